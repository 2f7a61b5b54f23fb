"""Entry points that run the jobs against a directory of raw feeds.

Each takes a SparkSession and the data directory and returns a DataFrame. Those that write output also take `out_dir`,
the workspace directory; if omitted, they use temporary storage that lasts until the application ends. The `*_sql`
modules define equivalent DuckDB queries, which the tests use for expected results.
"""
