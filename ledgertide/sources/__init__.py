"""Data sources and sinks: nodes, landing directories, exports and the warehouse."""
