"""Predefined queries: functions that take a SparkSession and a directory of Parquet tables and return a DataFrame.

Queries that run a full job write its output to a new directory under ``spark.checkpoint.dir``. To choose the output
path, call the job in ``proofsheet.plans`` or ``proofsheet.streaming`` directly. Each module has a ``_sql`` counterpart
with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
