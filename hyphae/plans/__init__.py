"""Batch jobs.

Every job takes a SparkSession and the input table directory, and returns its result. Jobs that
write output also take `output_dir`, which defaults to a new directory under the shared checkpoint
directory. Each `*_sql` module holds the DuckDB reference queries that the tests compare the
corresponding jobs against.
"""
