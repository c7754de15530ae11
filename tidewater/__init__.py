"""tidewater: batch and streaming analytics as functions over Spark DataFrames.

Subpackages:

* ``sources``   – readers for the raw tables, message envelopes and log lines, and sinks.
* ``functions`` – column-level helpers (tokenizers, time buckets, vector math).
* ``operators`` – reusable relational, temporal, stateful, pattern and graph operators.
* ``plans``     – the analytic jobs, one module per domain, each a function ``(spark, root)``.
* ``streaming`` – Structured Streaming forms of the stateful jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
