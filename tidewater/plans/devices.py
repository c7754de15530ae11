"""Device event jobs: transition-rule validation, invalid pairs, idle alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import MICROS_PER_MINUTE, add_micros
from tidewater.operators.scan import neighbour
from tidewater.operators.statemachine import state_machine
from tidewater.sources.tables import read_table

INITIAL_STATE = "new"
TERMINAL_STATE = "closed"
MAX_RULE_ROWS = 10_000


def device_events(spark: SparkSession, root: str) -> DataFrame:
    ev = read_table(spark, root, "machine_events", ["event_seq", "source_address", "event_type", "event_ts"])
    return ev.dropDuplicates(["event_seq"])


def machine_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_rules", ["from_state", "event_type", "to_state"])


def state_machine_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every event whose (current state, event type) has no rule, with the state before it."""
    ev = device_events(spark, root)
    out = state_machine(ev, ["source_address"], ["event_seq"], "event_type", machine_rules(spark, root),
                        INITIAL_STATE, {TERMINAL_STATE: INITIAL_STATE})
    return out.where(~F.col("valid")).select("event_seq", "source_address", "event_ts", "state", "event_type")


def invalid_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Every (state, event type) pair the rules do not allow.

    States come from the fixed rule table; its size is checked and its state
    names travel as a literal list that every distinct event type is paired with.
    """
    rules = machine_rules(spark, root)
    if rules.limit(MAX_RULE_ROWS + 1).count() > MAX_RULE_ROWS:
        raise ValueError("rule table too large to ship to every task")
    states = sorted(r[0] for r in rules.select("from_state").distinct().collect())
    types = rules.select("event_type").unionByName(device_events(spark, root).select("event_type")).distinct()
    pairs = types.select(F.explode(F.array(*[F.lit(x) for x in states])).alias("state"), "event_type")
    allowed = rules.select(F.col("from_state").alias("state"), "event_type")
    return pairs.join(allowed, ["state", "event_type"], "left_anti").select("state", "event_type")


INVALID_TRANSITION_MATRIX_SQL = """
SELECT s.state, t.event_type FROM (SELECT DISTINCT from_state AS state FROM machine_rules) s,
  (SELECT event_type FROM machine_rules UNION SELECT event_type FROM machine_events) t
WHERE NOT EXISTS (SELECT 1 FROM machine_rules r WHERE r.from_state = s.state AND r.event_type IS NOT DISTINCT FROM t.event_type)
"""


def device_idle_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts when thirty minutes of event time pass without an event of the device."""
    ev = device_events(spark, root)
    nxt = neighbour(ev, ["source_address"], ["event_ts", "event_seq"], ["event_ts"], "next")
    alert = add_micros("event_ts", 30 * MICROS_PER_MINUTE)
    fired = nxt.where(F.col("next_event_ts").isNull() | (F.col("next_event_ts") > alert))
    return fired.select("source_address", F.col("event_ts").alias("last_event_ts"), alert.alias("alert_ts"),
                        "next_event_ts")


DEVICE_IDLE_ALERTS_SQL = """
SELECT source_address, event_ts AS last_event_ts, event_ts + INTERVAL 30 MINUTE AS alert_ts, nts AS next_event_ts
FROM (SELECT *, lead(event_ts) OVER (PARTITION BY source_address ORDER BY event_ts, event_seq) AS nts
      FROM (SELECT DISTINCT * FROM machine_events))
WHERE nts IS NULL OR nts > event_ts + INTERVAL 30 MINUTE
"""


STATE_MACHINE_ALERTS_SQL = """
WITH RECURSIVE e AS (SELECT *, row_number() OVER (PARTITION BY source_address ORDER BY event_seq) AS rn
                     FROM (SELECT DISTINCT * FROM machine_events)),
s(source_address, rn, event_seq, event_ts, event_type, state, valid, after) AS (
  SELECT e.source_address, e.rn, e.event_seq, e.event_ts, e.event_type, 'new', r.to_state IS NOT NULL,
         CASE WHEN r.to_state = 'closed' THEN 'new' ELSE COALESCE(r.to_state, 'new') END
  FROM e LEFT JOIN machine_rules r ON r.from_state = 'new' AND r.event_type = e.event_type WHERE e.rn = 1
  UNION ALL
  SELECT e.source_address, e.rn, e.event_seq, e.event_ts, e.event_type, s.after,
         (SELECT COUNT(*) FROM machine_rules r WHERE r.from_state = s.after AND r.event_type = e.event_type) > 0,
         COALESCE((SELECT CASE WHEN r.to_state = 'closed' THEN 'new' ELSE r.to_state END FROM machine_rules r
                   WHERE r.from_state = s.after AND r.event_type = e.event_type), s.after)
  FROM s JOIN e ON e.source_address = s.source_address AND e.rn = s.rn + 1)
SELECT event_seq, source_address, event_ts, state, event_type FROM s WHERE NOT valid
"""
