"""Analytic jobs, one module per domain. Each job is ``job(spark, root) -> DataFrame``
where ``root`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that can be stated in SQL carry that statement beside them as a constant
(DuckDB dialect, over views named like the tables); the tests compare both."""
