"""Job entry points that take ``(spark, data_dir)`` and read a lake or a directory of input tables.

Jobs that write output use a new directory under ``spark.checkpoint.dir`` and never modify their
inputs. Where a job can be expressed in DuckDB SQL, the reference query is defined as a constant
below the function, and the tests assert that both return the same result.
"""
