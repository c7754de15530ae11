"""Application log jobs over landed message-queue records (``kafka_records``).

Valid records are decoded by :mod:`tidewater.sources.messages` (one per
``(topic, kpartition, koffset)``); the rest are quarantined with a reason.
The hot service user that writes a large share of all records is handled by
the chunked per-key scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import whitespace_split, word_tokens
from tidewater.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, add_micros, bucket_start
from tidewater.operators.scan import running_aggregate
from tidewater.sources.messages import quarantined_records, valid_log_events
from tidewater.sources.tables import read_table

RECORD_ORDER = ["topic", "kpartition", "koffset"]


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kafka_records", ["topic", "kpartition", "koffset", "msg_key", "msg_value",
                                                     "kafka_ts"])


def log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed log rows of the valid records, re-deliveries dropped."""
    return valid_log_events(records(spark, root))


def log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records that fail decoding, with the first reason and the raw value."""
    return quarantined_records(records(spark, root))


def write_log_tables(spark: SparkSession, root: str, path: str) -> None:
    """Write valid rows partitioned by UTC event date, and the quarantine beside them."""
    rows = log_ingest(spark, root).withColumn("event_date", F.to_date("event_time"))
    (rows.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(f"{path}/events"))
    log_quarantine(spark, root).write.mode("overwrite").parquet(f"{path}/quarantine")


_DECODE_SQL = r"""
d AS (SELECT *, try(decode(msg_value)) AS txt FROM (SELECT DISTINCT * FROM kafka_records)),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS js FROM d),
c AS (SELECT *, CASE WHEN msg_value IS NULL THEN 'null_value'
                     WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'not_json'
                     WHEN COALESCE(json_type(js, '$.timestamp'), '') <> 'VARCHAR' THEN 'no_timestamp'
                     WHEN NOT regexp_full_match(json_extract_string(js, '$.timestamp'),
                          '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN 'bad_timestamp'
                     WHEN COALESCE(json_type(js, '$.event'), '') <> 'OBJECT'
                          OR COALESCE(json_type(js, '$.event.type'), '') <> 'VARCHAR' THEN 'no_event_type'
                END AS reason FROM j),
v AS (SELECT topic, kpartition, koffset,
             CAST(CAST(json_extract_string(js, '$.timestamp') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_time,
             json_extract_string(js, '$.user') AS "user", json_extract_string(js, '$.event.type') AS event_type,
             json_extract_string(js, '$.event.message') AS message, kafka_ts FROM c WHERE reason IS NULL)
"""

LOG_INGEST_SQL = "WITH " + _DECODE_SQL + "SELECT * FROM v"

LOG_QUARANTINE_SQL = "WITH " + _DECODE_SQL + """
SELECT topic, kpartition, koffset, reason, msg_value AS raw FROM c WHERE reason IS NOT NULL
"""


def _is_error():
    return F.upper(F.col("event_type")) == "ERROR"


def log_hourly_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user and one-hour event-time window: events and errors (null user is a group)."""
    ev = log_ingest(spark, root)
    start = bucket_start("event_time", MICROS_PER_HOUR)
    out = ev.groupBy(start.alias("window_start"), "user").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum(F.when(_is_error(), 1).otherwise(0)).cast("long").alias("n_errors"))
    return out.select("window_start", add_micros("window_start", MICROS_PER_HOUR).alias("window_end"), "user",
                      "n_events", "n_errors")


LOG_HOURLY_USER_COUNTS_SQL = "WITH " + _DECODE_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       "user", COUNT(*) AS n_events, SUM(CASE WHEN upper(event_type) = 'ERROR' THEN 1 ELSE 0 END) AS n_errors
FROM v GROUP BY 1, 2, 3
"""


def late_log_records(spark: SparkSession, root: str) -> DataFrame:
    """Records behind a watermark of two seconds of bounded out-of-orderness (arrival order)."""
    ev = log_ingest(spark, root)
    seen = running_aggregate(ev, [], ["kafka_ts"] + RECORD_ORDER, {"_max": ("max", F.col("event_time"))},
                             inclusive=False)
    seen = seen.withColumn("watermark_ts", add_micros("_max", -2 * MICROS_PER_SECOND))
    return seen.where(F.col("event_time") <= F.col("watermark_ts")).select(
        "topic", "kpartition", "koffset", "event_time", "watermark_ts")


LATE_LOG_RECORDS_SQL = "WITH " + _DECODE_SQL + """
SELECT topic, kpartition, koffset, event_time, wm AS watermark_ts FROM (
  SELECT *, MAX(event_time) OVER (ORDER BY kafka_ts, topic, kpartition, koffset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 SECOND AS wm FROM v)
WHERE event_time <= wm
"""

USER_ORDER = ["event_time"] + RECORD_ORDER


def log_error_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Per user, maximal runs of three or more consecutive error events."""
    ev = log_ingest(spark, root).where(F.col("user").isNotNull())
    ev = ev.withColumn("_err", _is_error())
    # Rows of one run of errors share the count of non-errors seen before them.
    run = running_aggregate(ev, ["user"], USER_ORDER, {"_run": ("sum", F.when(F.col("_err"), 0).otherwise(1))})
    runs = run.where(F.col("_err")).groupBy("user", "_run").agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("n_errors"))
    return runs.where(F.col("n_errors") >= 3).select("user", "start_time", "end_time", "n_errors")


LOG_ERROR_BURSTS_SQL = "WITH " + _DECODE_SQL + """,
e AS (SELECT *, upper(event_type) = 'ERROR' AS err,
             SUM(CASE WHEN upper(event_type) = 'ERROR' THEN 0 ELSE 1 END) OVER (
               PARTITION BY "user" ORDER BY event_time, topic, kpartition, koffset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM v WHERE "user" IS NOT NULL)
SELECT "user", MIN(event_time) AS start_time, MAX(event_time) AS end_time, COUNT(*) AS n_errors
FROM e WHERE err GROUP BY "user", run HAVING COUNT(*) >= 3
"""


def log_error_timeouts(spark: SparkSession, root: str) -> DataFrame:
    """Errors with no recovery (INFO) event of the same user within the next five minutes."""
    return error_timeouts(log_ingest(spark, root))


def error_timeouts(events: DataFrame) -> DataFrame:
    """Errors among the decoded ``events`` that no recovery follows in time.

    Time is cut into slots of five minutes. A recovery within reach of an error is a later one of the error's own slot,
    so the last one there tells, or one of the next slot, where the first one does.
    """
    step = 5 * MICROS_PER_MINUTE
    kind = F.upper(F.col("event_type"))
    ev = events.where(F.col("user").isNotNull() & kind.isin("ERROR", "INFO")).select(
        "user", "event_time", *RECORD_ORDER, (kind == "ERROR").alias("_err"), bucket_start("event_time", step).alias("_slot"))
    none = F.lit(None).cast("timestamp_ntz")
    own = F.struct(F.col("_slot").alias("slot"), F.when(~F.col("_err"), F.col("event_time")).alias("here"), none.alias("next"))
    before = F.struct(add_micros("_slot", -step).alias("slot"), none.alias("here"), F.col("event_time").alias("next"))
    seen = ev.select("user", "event_time", *RECORD_ORDER, "_err", F.explode(F.when(F.col("_err"), F.array(own)).otherwise(F.array(own, before))).alias("_s"))
    slot = Window.partitionBy("user", "_s.slot")
    seen = seen.withColumns({"_last": F.max("_s.here").over(slot), "_first": F.min("_s.next").over(slot)})
    recovered = (F.col("_last") > F.col("event_time")) | (F.col("_first") <= add_micros("event_time", step))
    return seen.where(F.col("_err") & ~F.coalesce(recovered, F.lit(False))).select(
        "user", F.col("event_time").alias("error_time"), *RECORD_ORDER)


LOG_ERROR_TIMEOUTS_SQL = "WITH " + _DECODE_SQL + """
SELECT e."user", e.event_time AS error_time, e.topic, e.kpartition, e.koffset FROM v e
WHERE e."user" IS NOT NULL AND upper(e.event_type) = 'ERROR' AND NOT EXISTS (
  SELECT 1 FROM v r WHERE r."user" = e."user" AND upper(r.event_type) = 'INFO'
    AND r.event_time > e.event_time AND r.event_time <= e.event_time + INTERVAL 5 MINUTE)
"""


def user_event_type_bags(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the multiset of event types as a map type -> count."""
    ev = log_ingest(spark, root).where(F.col("user").isNotNull())
    per = ev.groupBy("user", "event_type").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("user").agg(
        F.map_from_entries(F.collect_list(F.struct("event_type", "n"))).alias("type_counts"),
        F.sum("n").alias("n_events"))


USER_EVENT_TYPE_BAGS_SQL = "WITH " + _DECODE_SQL + """,
p AS (SELECT "user", event_type, COUNT(*) AS n FROM v WHERE "user" IS NOT NULL GROUP BY 1, 2)
SELECT "user", map_from_entries(list(struct_pack(k := event_type, v := n))) AS type_counts,
       CAST(SUM(n) AS BIGINT) AS n_events FROM p GROUP BY 1
"""


def socket_window_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per five-second event-time window; words split at single white-space characters."""
    ev = log_ingest(spark, root).where(F.col("message").isNotNull())
    words = ev.select(bucket_start("event_time", 5 * MICROS_PER_SECOND).alias("window_start"),
                      F.explode(whitespace_split("message")).alias("word"))
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))


SOCKET_WINDOW_WORD_COUNT_SQL = "WITH " + _DECODE_SQL + r""",
m AS (SELECT time_bucket(INTERVAL 5 SECOND, event_time) AS window_start, message,
             regexp_replace(message, '[ \t\n\x0B\f\r]+$', '') AS stripped FROM v WHERE message IS NOT NULL),
w AS (SELECT window_start, unnest(CASE WHEN message = '' THEN [''] WHEN stripped = '' THEN []::VARCHAR[]
                                       ELSE regexp_split_to_array(stripped, '[ \t\n\x0B\f\r]') END) AS word FROM m)
SELECT window_start, word, COUNT(*) AS n FROM w GROUP BY 1, 2
"""


def count_window_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Per word, count windows of ten occurrences sliding by five: one row per firing.

    The k-th firing of a word happens at its 5k-th occurrence and covers the
    last min(10, 5k) occurrences, so the firings follow from each word's total.
    """
    ev = log_ingest(spark, root).where(F.col("message").isNotNull())
    counts = ev.select(F.explode(word_tokens("message")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("_c"))
    fired = counts.where(F.col("_c") >= 5).select(
        "word", F.explode(F.sequence(F.lit(1).cast("long"), F.floor(F.col("_c") / 5).cast("long"))).alias("firing"))
    return fired.select("word", "firing", F.least(F.lit(10).cast("long"), 5 * F.col("firing")).alias("n"))


COUNT_WINDOW_WORD_COUNT_SQL = "WITH " + _DECODE_SQL + """,
w AS (SELECT unnest(regexp_split_to_array(lower(message), '[^a-z0-9_]+')) AS word FROM v WHERE message IS NOT NULL),
wc AS (SELECT word, COUNT(*) AS c FROM w WHERE word <> '' GROUP BY 1)
SELECT word, k AS firing, LEAST(10, 5 * k) AS n FROM wc, range(1, c // 5 + 1) r(k)
"""


def message_template(message) -> Column:
    """First line of a message with quoted text as '?' and words that hold a digit as #."""
    line = F.regexp_replace(F.substring_index(message, "\n", 1), "'[^']*'", "'?'")
    return F.regexp_replace(line, r"(?<![\p{L}\p{Nd}])\p{L}*+\p{Nd}[\p{L}\p{Nd}]*+", "#")


def log_message_templates(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of log message by level: how often, by how many users, since when and until when."""
    records = log_ingest(spark, root).where(F.col("message").isNotNull())
    return records.groupBy(F.upper("event_type").alias("level"), message_template("message").alias("template")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("user").alias("n_users"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


LOG_MESSAGE_TEMPLATES_SQL = r"""
SELECT upper(event_type) AS level,
       regexp_replace(regexp_replace(split_part(message, chr(10), 1), '''[^'']*''', '''?''', 'g'),
                      '[\p{L}\p{Nd}]*\p{Nd}[\p{L}\p{Nd}]*', '#', 'g') AS template,
       COUNT(*) AS n_records, COUNT(DISTINCT "user") AS n_users, MIN(event_time) AS first_time, MAX(event_time) AS last_time
FROM (""" + LOG_INGEST_SQL + """) WHERE message IS NOT NULL GROUP BY 1, 2
"""
