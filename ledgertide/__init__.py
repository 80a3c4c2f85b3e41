"""Ingestion, reporting and fund tracing for Ethereum-style chains on PySpark."""
