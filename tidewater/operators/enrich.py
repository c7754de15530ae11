"""Asynchronous per-row enrichment from an external service.

Each distinct key is asked for once: the keys stream through ``mapInPandas``, and
every Arrow batch of them goes to the service through a pool of at most
``concurrency`` threads, with a wait of at most ``timeout_s`` per call. A join
then attaches the answers (or a time-out/error status) to the rows. Concurrency
is bounded per task, so the whole job issues at most ``concurrency x tasks``
calls at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, TimeoutError as FutureTimeout

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def async_enrich(df: DataFrame, key: str, client_factory: Callable[[], Callable], fields: dict[str, str],
                 concurrency: int = 16, timeout_s: float = 2.0) -> DataFrame:
    """Add ``fields`` (name -> Spark type) fetched per key, plus ``lookup_status``.

    ``client_factory()`` runs once per task and returns ``fetch(key) -> dict``;
    a fetch returning ``None`` means "not found".
    """
    names = list(fields)
    schema = ", ".join([f"_key {df.schema[key].dataType.simpleString()}", *[f"_a{i} {t}" for i, t in enumerate(fields.values())], "_status string"])

    def run(batches):
        fetch = client_factory()
        pool = ThreadPoolExecutor(max_workers=concurrency)
        try:
            for pdf in batches:
                keys = pdf["_key"]
                futures = {k: pool.submit(fetch, k) for k in keys}
                answers, status = {}, {}
                for k, fut in futures.items():
                    try:
                        res = fut.result(timeout=timeout_s)
                        answers[k] = res
                        status[k] = "ok" if res is not None else "not_found"
                    except FutureTimeout:
                        answers[k], status[k] = None, "timeout"
                    except Exception:
                        answers[k], status[k] = None, "error"
                if "timeout" in status.values():  # calls that hang keep their threads
                    pool.shutdown(wait=False, cancel_futures=True)
                    pool = ThreadPoolExecutor(max_workers=concurrency)
                out = pdf.copy()
                for i, n in enumerate(names):
                    out[f"_a{i}"] = [(answers[k] or {}).get(n) for k in keys]
                out["_status"] = [status[k] for k in keys]
                yield out
        finally:
            pool.shutdown(wait=False, cancel_futures=True)

    found = df.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct().mapInPandas(run, schema)
    return df.join(found, df[key] == found["_key"], "left").select(
        *[df[c] for c in df.columns], *[F.col(f"_a{i}").alias(n) for i, n in enumerate(names)], F.coalesce("_status", F.lit("no_key")).alias("lookup_status"))
