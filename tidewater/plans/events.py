"""Jobs over the ``events`` click stream: hourly statistics and funnel matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, bucket_start, epoch_micros
from tidewater.operators.temporal import asof_join
from tidewater.sources.tables import read_table


def hourly_event_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per one-hour tumbling window: rows, value total (each rounded to cents) and distinct types."""
    ev = read_table(spark, root, "events", ["ts", "value", "event_type"]).where(F.col("ts").isNotNull())
    return ev.groupBy(bucket_start("ts", MICROS_PER_HOUR).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_events"),
        (F.sum(F.round(F.col("value") * 100).cast("long")).cast("double") / 100.0).alias("total_value"),
        F.count_distinct("event_type").alias("n_types"))


HOURLY_EVENT_STATS_SQL = """
SELECT date_trunc('hour', ts) AS window_start, COUNT(*) AS n_events,
       SUM(CAST(ROUND(value * 100) AS BIGINT)) / 100.0 AS total_value, COUNT(DISTINCT event_type) AS n_types
FROM events WHERE ts IS NOT NULL GROUP BY 1
"""


def event_funnel_matches(spark: SparkSession, root: str) -> DataFrame:
    """Per user, view then click then purchase within one hour, greedy from the start.

    Each match starts at the earliest open view that completes, takes the first
    click after it and the first purchase after that click, and matching resumes
    after the purchase (the pattern matcher's ``past_last`` skip).
    """
    return event_funnel_pattern_matches(spark, root)


def funnel_pattern():
    """view, then click, then purchase, other events allowed between, within one hour."""
    from tidewater.functions.time import MICROS_PER_HOUR
    from tidewater.operators.patterns import Pattern
    kind = F.col("event_type")
    return (Pattern.begin("view", kind == "view").followed_by("click", kind == "click")
                   .followed_by("purchase", kind == "purchase").within(MICROS_PER_HOUR))


def event_funnel_pattern_matches(spark: SparkSession, root: str) -> DataFrame:
    """The funnel of :func:`event_funnel_matches`, found by the general pattern matcher."""
    from tidewater.operators.patterns import match_pattern
    ev = read_table(spark, root, "events", ["event_id", "ts", "user_id", "event_type"]).where(
        F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    m = match_pattern(ev, ["user_id"], ["ts", "event_id"], "event_id", "ts", funnel_pattern())
    return m.where(F.col("kind") == "match").select(
        "user_id", F.col("view_ids")[0].alias("view_id"), F.col("click_ids")[0].alias("click_id"),
        F.col("purchase_ids")[0].alias("purchase_id"), F.col("view_ts")[0].alias("view_ts"),
        F.col("purchase_ts")[0].alias("purchase_ts"))


def last_clicks(purchases: DataFrame, clicks: DataFrame) -> DataFrame:
    """Purchases with the user's last click in the 24 hours before each, or nulls."""
    clicks = clicks.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", F.col("event_id").alias("click_id"), F.col("ts").alias("click_ts"))
    j = asof_join(purchases, clicks, ["user_id"], "purchase_ts", "click_ts", ["click_id", "click_ts"], right_tiebreak=["click_id"])
    recent = epoch_micros("purchase_ts") - epoch_micros("click_ts") <= MICROS_PER_DAY
    return j.withColumns({c: F.when(recent, F.col(c)) for c in ("click_id", "click_ts")})


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the click that led to it; purchases without a click in the 24 hours before are kept."""
    ev = read_table(spark, root, "events", ["event_id", "user_id", "ts", "event_type", "value"])
    purchases = ev.where(F.col("event_type") == "purchase").select(
        F.col("event_id").alias("purchase_id"), "user_id", F.col("ts").alias("purchase_ts"), "value")
    return last_clicks(purchases, ev.where(F.col("event_type") == "click"))


PURCHASE_ATTRIBUTION_SQL = """
WITH p AS (SELECT *, row_number() OVER () AS row_id FROM events WHERE event_type = 'purchase'),
c AS (SELECT p.row_id, c.event_id AS click_id, c.ts AS click_ts,
             row_number() OVER (PARTITION BY p.row_id ORDER BY c.ts DESC, c.event_id DESC) AS n
      FROM p JOIN events c ON c.event_type = 'click' AND c.user_id = p.user_id AND c.ts BETWEEN p.ts - INTERVAL 24 HOUR AND p.ts)
SELECT event_id AS purchase_id, user_id, ts AS purchase_ts, value, click_id, click_ts
FROM p LEFT JOIN c ON c.row_id = p.row_id AND c.n = 1
"""
