"""Vehicle telemetry jobs: trips, count windows, running maxima, latest readings,
delta-triggered top speeds and the fuel-rate regression.

A fleet has few cars, each with a large share of all readings, so every
per-car ordered computation uses the chunked scans rather than one task per car.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import MICROS_PER_MINUTE, add_micros, epoch_micros, from_epoch_micros
from tidewater.operators.gaussian import fit_gaussian
from tidewater.operators.patterns import Pattern, match_pattern
from tidewater.operators.ranking import extreme_row
from tidewater.operators.scan import neighbour, running_aggregate
from tidewater.operators.sequential import KeyedProcessor, sequential_scan
from tidewater.sources.tables import read_table

READING = ["car_id", "ts", "speed_kmh", "odometer_m", "fuel_lph"]


def readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per (car_id, ts): copies of a reading are removed."""
    return read_table(spark, root, "car_telemetry", READING).dropDuplicates(["car_id", "ts"])


def car_trip_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Trips split by gaps of more than ten minutes: length, count and top speed."""
    r = readings(spark, root)
    prev = neighbour(r, ["car_id"], ["ts"], ["ts"], "previous")
    new_trip = (F.col("prev_ts").isNull() | (epoch_micros("ts") - epoch_micros("prev_ts") > 10 * MICROS_PER_MINUTE))
    trip = running_aggregate(prev.withColumn("_new", new_trip.cast("long")), ["car_id"], ["ts"],
                             {"_trip": ("sum", F.col("_new"))}, stats_from=r)
    out = trip.groupBy("car_id", "_trip").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("n_readings"),
        F.max("speed_kmh").alias("max_speed"), (F.max("odometer_m") - F.min("odometer_m")).alias("distance_m"))
    return out.select("car_id", "session_start", add_micros("_last", 10 * MICROS_PER_MINUTE).alias("session_end"),
                      "n_readings", "max_speed", "distance_m")


CAR_TRIP_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM car_telemetry),
s AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY car_id ORDER BY ts)),
k AS (SELECT *, SUM(st) OVER (PARTITION BY car_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip FROM s)
SELECT car_id, MIN(ts) AS session_start, MAX(ts) + INTERVAL 10 MINUTE AS session_end, COUNT(*) AS n_readings,
       MAX(speed_kmh) AS max_speed, MAX(odometer_m) - MIN(odometer_m) AS distance_m FROM k GROUP BY car_id, trip
"""


def car_count_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per car, tumbling windows of 100 readings in ts order; only full windows fire."""
    r = readings(spark, root)
    num = running_aggregate(r, ["car_id"], ["ts"], {"_n": ("sum", F.lit(1).cast("long"))})
    num = num.withColumn("window_index", F.floor((F.col("_n") - 1) / 100).cast("long"))
    out = num.groupBy("car_id", "window_index").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.avg("speed_kmh").alias("avg_speed"),
        F.count(F.lit(1)).alias("_size"))
    return out.where(F.col("_size") == 100).select("car_id", "window_index", "first_ts", "last_ts", "avg_speed")


CAR_COUNT_WINDOWS_SQL = """
WITH n AS (SELECT *, (row_number() OVER (PARTITION BY car_id ORDER BY ts) - 1) // 100 AS window_index
           FROM (SELECT DISTINCT * FROM car_telemetry))
SELECT car_id, window_index, MIN(ts) AS first_ts, MAX(ts) AS last_ts, AVG(speed_kmh) AS avg_speed
FROM n GROUP BY 1, 2 HAVING COUNT(*) = 100
"""


def car_running_max_speed(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the car's top speed so far and the earliest reading that reached it."""
    r = readings(spark, root).where(F.col("speed_kmh").isNotNull())
    best = F.struct(F.col("speed_kmh").alias("s"), (-epoch_micros("ts")).alias("t"))
    out = running_aggregate(r, ["car_id"], ["ts"], {"_best": ("max", best)})
    return out.select("car_id", "ts", "speed_kmh", F.col("_best.s").alias("max_speed"),
                      from_epoch_micros(-F.col("_best.t")).alias("max_speed_ts"))


CAR_RUNNING_MAX_SPEED_SQL = """
WITH r AS (SELECT DISTINCT * FROM car_telemetry WHERE speed_kmh IS NOT NULL),
m AS (SELECT *, MAX(speed_kmh) OVER (PARTITION BY car_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx
      FROM r)
SELECT car_id, ts, speed_kmh, mx AS max_speed,
       (SELECT MIN(x.ts) FROM r x WHERE x.car_id = m.car_id AND x.speed_kmh = m.mx AND x.ts <= m.ts) AS max_speed_ts
FROM m
"""


def latest_car_reading(spark: SparkSession, root: str) -> DataFrame:
    """The latest reading of every car (largest ts), nulls kept."""
    r = readings(spark, root)
    return extreme_row(r, ["car_id"], ["ts", "speed_kmh", "odometer_m", "fuel_lph"], F.col("ts"))


LATEST_CAR_READING_SQL = """
SELECT car_id, ts, speed_kmh, odometer_m, fuel_lph FROM (
  SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY ts DESC) AS rn FROM (SELECT DISTINCT * FROM car_telemetry))
WHERE rn = 1
"""


def fuel_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of fuel rate against speed over all readings."""
    r = readings(spark, root).where(F.col("speed_kmh").isNotNull() & F.col("fuel_lph").isNotNull())
    return r.agg(F.regr_intercept("fuel_lph", "speed_kmh").alias("theta0"),
                 F.regr_slope("fuel_lph", "speed_kmh").alias("theta1"), F.count(F.lit(1)).alias("n_points"))


FUEL_REGRESSION_SQL = """
SELECT regr_intercept(fuel_lph, speed_kmh) AS theta0, regr_slope(fuel_lph, speed_kmh) AS theta1, COUNT(*) AS n_points
FROM (SELECT DISTINCT * FROM car_telemetry) WHERE speed_kmh IS NOT NULL AND fuel_lph IS NOT NULL
"""


class TopSpeedTrigger(KeyedProcessor):
    """Delta trigger on distance with a ten-second look-back window.

    The first reading anchors; a reading more than 50 m past the anchor fires
    and becomes the anchor. A firing reports the fastest reading (earliest on
    ties) with ts in (fire_ts - 10 s, fire_ts]. Only the last ten seconds of
    readings are kept.
    """

    columns = ["car_id", "fire_ts", "ts", "speed_kmh", "odometer_m"]
    span = pd.Timedelta(seconds=10)
    threshold = 50.0

    def new_key(self, key):
        self.anchor = None
        self.recent = deque()

    def row(self, rec):
        car_id, ts, speed, odo = rec[0], rec[1], rec[2], rec[3]
        self.recent.append((ts, speed, odo))
        while self.recent and self.recent[0][0] <= ts - self.span:
            self.recent.popleft()
        if self.anchor is None:
            self.anchor = odo
            return
        if odo - self.anchor > self.threshold:
            self.anchor = odo
            best = None
            for r_ts, r_speed, r_odo in self.recent:
                if best is None or r_speed > best[1]:
                    best = (r_ts, r_speed, r_odo)
            self.emit(car_id, ts, best[0], best[1], best[2])


def top_speed_windowing(spark: SparkSession, root: str) -> DataFrame:
    """Per car, the top speed of the last ten seconds each time it covers more than 50 m."""
    r = readings(spark, root).where(F.col("speed_kmh").isNotNull() & F.col("odometer_m").isNotNull())
    r = r.select("car_id", "ts", "speed_kmh", "odometer_m")
    schema = "car_id long, fire_ts timestamp_ntz, ts timestamp_ntz, speed_kmh double, odometer_m double"
    return sequential_scan(r, ["car_id"], ["ts"], TopSpeedTrigger, schema)


def reading_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log density of each reading under a normal distribution of speed and fuel rate; the lowest are the most unusual."""
    r = readings(spark, root).where(F.col("speed_kmh").isNotNull() & F.col("fuel_lph").isNotNull())
    fitted = fit_gaussian(r, ["speed_kmh", "fuel_lph"])
    return r.select("car_id", "ts", "speed_kmh", "fuel_lph", fitted.log_density().alias("log_density"))


READING_ANOMALY_SCORES_SQL = """
WITH r AS (SELECT DISTINCT car_id, ts, speed_kmh AS s, fuel_lph AS f FROM car_telemetry WHERE speed_kmh IS NOT NULL AND fuel_lph IS NOT NULL),
m AS (SELECT avg(s) AS ms, avg(f) AS mf, var_samp(s) AS vs, var_samp(f) AS vf, covar_samp(s, f) AS c FROM r)
SELECT car_id, ts, s AS speed_kmh, f AS fuel_lph,
       -0.5 * ((vf * (s - ms) ** 2 - 2 * c * (s - ms) * (f - mf) + vs * (f - mf) ** 2) / (vs * vf - c * c)
               + ln(vs * vf - c * c) + 2 * ln(2 * pi())) AS log_density
FROM r, m
"""


def stop_and_go_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Three stops in direct succession, each followed by moving off again, within ten minutes.

    Only readings where a car stops or moves off matter to the pattern; every reading is numbered first, to count
    those in between.
    """
    r = readings(spark, root).where(F.col("speed_kmh").isNotNull()).select("car_id", "ts", (F.col("speed_kmh") < 5).alias("standing"))
    r = neighbour(r, ["car_id"], ["ts"], ["standing"], "previous")
    r = running_aggregate(r, ["car_id"], ["ts"], {"number": ("sum", F.lit(1).cast("long"))})
    changes = r.where(~F.col("standing").eqNullSafe(F.col("prev_standing")))
    pattern = Pattern.begin("stop1", F.col("standing"))
    for name, standing in (("go1", False), ("stop2", True), ("go2", False), ("stop3", True), ("go3", False)):
        pattern.next(name, F.col("standing") == standing)
    found = match_pattern(changes, ["car_id"], ["ts"], "number", "ts", pattern.within(10 * MICROS_PER_MINUTE)).where(F.col("kind") == "match")
    return found.select("car_id", F.col("stop1_ts")[0].alias("start_ts"), F.col("go3_ts")[0].alias("end_ts"),
                        (F.col("go3_ids")[0] - F.col("stop1_ids")[0] + 1).alias("n_readings"))


def car_speed_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Speed of each car at every full minute, on a straight line between readings at most ten minutes apart."""
    r = readings(spark, root).where(F.col("speed_kmh").isNotNull()).select("car_id", "ts", "speed_kmh")
    r = neighbour(r, ["car_id"], ["ts"], ["ts", "speed_kmh"], "next").withColumns({"at": epoch_micros("ts"), "until": epoch_micros("next_ts")})
    near = F.coalesce(F.col("until") - F.col("at") <= 10 * MICROS_PER_MINUTE, F.lit(False))
    # A reading answers for the minutes from its own time up to the next reading.
    first, last = F.ceil(F.col("at") / MICROS_PER_MINUTE), F.floor(F.when(near, F.col("until") - 1).otherwise(F.col("at")) / MICROS_PER_MINUTE)
    m = r.where(first <= last).withColumn("minute", F.explode(F.sequence(first, last))).withColumn("minute", F.col("minute") * MICROS_PER_MINUTE)
    slope = (F.col("next_speed_kmh") - F.col("speed_kmh")) / (F.col("until") - F.col("at"))
    speed = F.when(F.col("minute") == F.col("at"), F.col("speed_kmh")).otherwise(F.col("speed_kmh") + slope * (F.col("minute") - F.col("at")))
    return m.select("car_id", from_epoch_micros("minute").alias("minute"), speed.alias("speed_kmh"))


CAR_SPEED_BY_MINUTE_SQL = """
WITH r AS (SELECT *, lead(ts) OVER w AS t2, lead(speed_kmh) OVER w AS s2
           FROM (SELECT DISTINCT car_id, ts, speed_kmh FROM car_telemetry WHERE speed_kmh IS NOT NULL) WINDOW w AS (PARTITION BY car_id ORDER BY ts)),
m AS (SELECT *, unnest(generate_series(date_trunc('minute', ts), CASE WHEN t2 <= ts + INTERVAL 10 MINUTE THEN t2 ELSE ts END, INTERVAL 1 MINUTE)) AS minute FROM r)
SELECT car_id, minute, CASE WHEN minute = ts THEN speed_kmh
                            ELSE speed_kmh + (s2 - speed_kmh) * (epoch_us(minute) - epoch_us(ts)) / (epoch_us(t2) - epoch_us(ts)) END AS speed_kmh
FROM m WHERE minute = ts OR (minute > ts AND minute < t2)
"""
