"""Structured Streaming forms of the stateful jobs.

Sources are file streams over a table folder (arrival order is file order),
sinks are exactly-once file sinks or idempotent ``foreachBatch`` merges, and
per-key state lives in the state store (RocksDB) through
``transformWithStateInPandas``, so a restarted query resumes from its
checkpoint without losing or doubling rows.
"""
