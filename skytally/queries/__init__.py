"""Predefined queries: functions that take ``(spark, data_dir)`` and run an operator or a job on a dataset.

Jobs write any output to a new directory under ``spark.checkpoint.dir`` and never modify the input dataset.
Most queries have a matching constant with the equivalent DuckDB SQL. It serves as a reference implementation,
is not optimised for scale, and is compared with the Spark result in the tests.
"""
