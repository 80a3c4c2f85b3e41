"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory is read-only (see `Dataset` for its layout). Queries that write tables use
their `output` argument, which defaults to a new directory under `spark.checkpoint.dir`.

The `sql` directory holds DuckDB reference implementations of most queries, written for clarity
rather than scale. The tests compare the Spark results against them.
"""
