"""Streaming jobs: spend-report upserts, account changelog merges with tier-count
retractions, log ingestion with quarantine, device state machines, seeded running balances and processing-time counts.

Each job takes a streaming DataFrame (see :func:`tidewater.streaming.sources.table_stream`)
and output/checkpoint paths, and returns the started-and-finished query or the
written table. Restarting with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from tidewater.functions.money import cents, from_cents
from tidewater.functions.time import MICROS_PER_HOUR, bucket_start
from tidewater.sources.messages import RECORD_KEY, decode_log_records
from tidewater.streaming.sinks import run_available, upsert_partitions, write_changelog
from tidewater.streaming.sources import use_rocksdb

ACCOUNT_BUCKETS = 64
MAX_RULE_ROWS = 10_000


# --------------------------------------------------------------------------- hourly spend report

def spend_report_upsert(txns: DataFrame, table_path: str, checkpoint: str):
    """Keep the hourly spend report at ``table_path`` current from a transaction stream.

    Re-delivered txn_ids are dropped with streaming deduplication (its state
    survives restarts), per-(account, hour) sums are kept in the state store,
    and every micro-batch upserts the changed rows into the report, rewriting
    only the days it touches. No transaction is dropped as late.
    """
    use_rocksdb(txns.sparkSession)
    fresh = txns.select("txn_id", "account_id", "ts", "amount").dropDuplicates(["txn_id"])
    agg = fresh.groupBy("account_id", bucket_start("ts", MICROS_PER_HOUR).alias("log_ts")).agg(
        F.sum(cents("amount")).alias("_c"), F.count(F.lit(1)).alias("n_txns"))
    rows = agg.select("account_id", "log_ts", from_cents("_c").alias("amount"), "n_txns",
                      F.to_date("log_ts").alias("log_date"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, table_path, ["account_id", "log_ts"], "log_date")

    writer = rows.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return run_available(writer)


def read_spend_report(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("account_id", "log_ts", "amount", "n_txns")


# --------------------------------------------------------------------------- account changelog

def merge_account_changes(changes: DataFrame, table_path: str, changelog_path: str, checkpoint: str):
    """Merge an account changelog stream into the account table at ``table_path``.

    The table keeps each account's latest change by (changed_at, change_id),
    deletes included as tombstones, so a change older than the applied one is
    ignored and copies count once. Each batch also appends to ``changelog_path``
    the tier-count changes it causes: -1 for an account leaving a tier
    (retraction), +1 for one entering it.
    """
    spark = changes.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        cols = ["change_id", "account_id", "op", "changed_at", "owner_name", "email", "tier", "credit_limit",
                "country"]
        b = batch.select(*cols).dropDuplicates(["change_id"])
        order = F.struct("changed_at", "change_id")
        latest = b.groupBy("account_id").agg(F.max_by(F.struct(*cols), order).alias("r")).select("r.*")
        latest = latest.withColumn("bucket", F.pmod(F.xxhash64("account_id"), F.lit(ACCOUNT_BUCKETS)))
        from tidewater.streaming.sources import path_exists
        if path_exists(spark, table_path):
            stored = spark.read.parquet(table_path).join(latest.select("account_id"), "account_id", "left_semi")
            both = stored.select(*latest.columns).unionByName(latest)
            winner = both.groupBy("account_id").agg(F.max_by(F.struct(*latest.columns), order).alias("r")).select("r.*")
            before = stored
        else:
            winner = latest
            before = None
        winner = winner.checkpoint(eager=True)
        live_after = winner.where(F.col("op") != "D").select("account_id", "tier")
        deltas = live_after.select("tier", F.lit(1).alias("delta"), "account_id")
        if before is not None:
            gone = before.where(F.col("op") != "D").select("tier", F.lit(-1).alias("delta"), "account_id")
            deltas = deltas.unionByName(gone)
        # An unchanged tier gives +1 and -1 for the same account and tier: they cancel.
        net = deltas.groupBy("account_id", "tier").agg(F.sum("delta").alias("delta")).where(F.col("delta") != 0)
        write_changelog(net.select("tier", "delta"), changelog_path, batch_id)
        upsert_partitions(winner, table_path, ["account_id"], "bucket")

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return run_available(writer)


def read_accounts(spark: SparkSession, table_path: str) -> DataFrame:
    """The live accounts of a merged table (tombstones left out)."""
    t = spark.read.parquet(table_path).where(F.col("op") != "D")
    return t.select("account_id", "owner_name", "email", "tier", "credit_limit", "country",
                    F.col("change_id").alias("last_change_id"), F.col("changed_at").alias("last_changed_at"))


def materialize_tier_counts(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Fold the tier-count changelog into current counts; tiers at zero disappear."""
    log = spark.read.parquet(changelog_path)
    return (log.groupBy("tier").agg(F.sum("delta").cast("long").alias("n_accounts"))
               .where(F.col("n_accounts") > 0))


# --------------------------------------------------------------------------- log ingestion

def ingest_log_records(records: DataFrame, events_path: str, quarantine_path: str, checkpoint: str):
    """Decode landed log records into typed rows partitioned by UTC event date, and
    quarantine the rest, each through an exactly-once file sink.

    Re-delivered records are dropped by streaming deduplication on
    (topic, kpartition, koffset), so a replay after a restart adds no rows.
    """
    use_rocksdb(records.sparkSession)
    decoded = decode_log_records(records.dropDuplicates(RECORD_KEY))
    valid = decoded.where(F.col("reason").isNull()).select(
        "topic", "kpartition", "koffset", "event_time", "user", "event_type", "message", "kafka_ts",
        F.to_date("event_time").alias("event_date"))
    bad = decoded.where(F.col("reason").isNotNull()).select(
        "topic", "kpartition", "koffset", "reason", F.col("msg_value").alias("raw"))
    q1 = run_available(valid.writeStream.format("parquet").partitionBy("event_date")
                            .option("path", events_path).option("checkpointLocation", f"{checkpoint}/events"))
    q2 = run_available(bad.writeStream.format("parquet").option("path", quarantine_path)
                          .option("checkpointLocation", f"{checkpoint}/quarantine"))
    return q1, q2


# --------------------------------------------------------------------------- device state machine

class DeviceStateProcessor(StatefulProcessor):
    """Per device: current state in keyed state; each batch's events run in event_seq order."""

    def __init__(self, transitions: dict, initial: str, resets: dict):
        self.transitions = transitions
        self.initial = initial
        self.resets = resets

    def init(self, handle) -> None:
        self.state = handle.getValueState("state", "state string")

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows)).sort_values("event_seq")
        state = self.state.get()[0] if self.state.exists() else self.initial
        out = []
        for seq, ts, etype in zip(pdf["event_seq"], pdf["event_ts"], pdf["event_type"]):
            nxt = self.transitions.get((state, etype))
            if nxt is None:
                out.append((seq, key[0], ts, state, etype))
            else:
                state = self.resets.get(nxt, nxt)
        self.state.update((state,))
        yield pd.DataFrame(out, columns=["event_seq", "source_address", "event_ts", "state", "event_type"])

    def close(self) -> None:
        pass


def state_machine_alert_stream(events: DataFrame, rules: DataFrame, alerts_path: str, checkpoint: str,
                               initial: str = "new", resets: dict | None = None):
    """Validate each device's events against the rules and append alerts to ``alerts_path``.

    The rule table is fixed and small (size-checked); it ships to every task
    inside the processor. Device state survives restarts in the state store.
    """
    spark = events.sparkSession
    use_rocksdb(spark)
    if rules.limit(MAX_RULE_ROWS + 1).count() > MAX_RULE_ROWS:
        raise ValueError("rule table too large to ship to every task")
    table = {(r[0], r[1]): r[2] for r in rules.select("from_state", "event_type", "to_state").collect()}
    proc = DeviceStateProcessor(table, initial, resets or {"closed": initial})
    out = events.select("event_seq", "source_address", "event_type", "event_ts").dropDuplicates(["event_seq"])
    out = out.groupBy("source_address").transformWithStateInPandas(
        proc, "event_seq long, source_address long, event_ts timestamp_ntz, state string, event_type string",
        "Append", "None")
    return run_available(out.writeStream.format("parquet").option("path", alerts_path)
                            .option("checkpointLocation", checkpoint))


# --------------------------------------------------------------------------- seeded running balances

class BalanceProcessor(StatefulProcessor):
    """Per account: running total (in cents) and count, seeded from a batch result."""

    def init(self, handle) -> None:
        self.total = handle.getValueState("balance", "cents long, n long")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.total.update((initialState["cents"], initialState["n"]))

    def handleInputRows(self, key, rows, timerValues):
        cents_sum, n = self.total.get() or (0, 0)
        for row in rows:  # one at a time, as a busy account has many
            cents_sum += round(row["amount"] * 100)
            n += 1
        self.total.update((cents_sum, n))
        yield Row(account_id=key[0], cents=cents_sum, n=n)

    def close(self) -> None:
        pass


def running_balance_stream(seed: DataFrame, txns: DataFrame, out_path: str, checkpoint: str):
    """Continue per-account totals from a stream, starting from ``seed`` (account_id, cents, n).

    Every batch appends each touched account's new totals; the latest row per
    account is its state. The keyed state can be read back after the job stops
    (see :func:`read_balance_state`).
    """
    use_rocksdb(txns.sparkSession)
    t = txns.select("txn_id", "account_id", "amount").dropDuplicates(["txn_id"])
    out = t.groupBy("account_id").transformWithState(
        BalanceProcessor(), "account_id long, cents long, n long", "Append", "None",
        initialState=seed.groupBy("account_id"))
    out = out.withColumn("_batch_ts", F.current_timestamp())
    return run_available(out.writeStream.format("parquet").option("path", out_path)
                            .option("checkpointLocation", checkpoint))


def read_balance_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keyed state of a stopped balance job, as a table (account_id, total_amount, n_txns)."""
    st = spark.read.format("statestore").option("stateVarName", "balance").load(checkpoint)
    return st.select(F.col("key.account_id").alias("account_id"),
                     from_cents(F.col("value.cents")).alias("total_amount"), F.col("value.n").alias("n_txns"))


# --------------------------------------------------------------------------- processing-time windows

def processing_time_counts(records: DataFrame, out_path: str, checkpoint: str, window: str = "5 seconds"):
    """Count records per window of processing time (the clock when each micro-batch runs).

    Counts are kept in the state store and the whole (small) result table is
    rewritten after every micro-batch, so a replayed batch leaves it unchanged.
    """
    stamped = records.withColumn("proc_time", F.current_timestamp())
    counts = stamped.groupBy(F.window("proc_time", window).alias("w")).agg(F.count(F.lit(1)).alias("n_records"))
    rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_records")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return run_available(rows.writeStream.outputMode("complete").foreachBatch(write)
                             .option("checkpointLocation", checkpoint))


# --------------------------------------------------------------------------- continuously updated top-N

def hourly_top_accounts_stream(txns: DataFrame, totals_path: str, top_path: str, changelog_path: str,
                               checkpoint: str, n: int = 5):
    """Keep the top ``n`` accounts per one-hour window current from a transaction stream.

    Per micro-batch: the changed (window, account) totals are upserted, the top
    ``n`` is recomputed only for the windows the batch touched, and every rank
    whose holder changed is written to ``changelog_path`` as a retraction (-1)
    of the old row and an insertion (+1) of the new one. The top table itself is
    upserted, so folding the changelog and reading the table agree.
    """
    from tidewater.operators.ranking import top_n
    from tidewater.streaming.sources import path_exists
    spark = txns.sparkSession
    use_rocksdb(spark)
    fresh = txns.select("txn_id", "account_id", "ts", "amount").dropDuplicates(["txn_id"])
    agg = fresh.groupBy(bucket_start("ts", MICROS_PER_HOUR).alias("window_start"), "account_id").agg(
        F.sum(cents("amount")).alias("cents"))
    rows = agg.withColumn("window_date", F.to_date("window_start"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, totals_path, ["window_start", "account_id"], "window_date")
        # The windows of one micro-batch are few (hours of event time).
        touched = [r[0] for r in batch.select("window_start").distinct().collect()]
        days = sorted({w.date() for w in touched})
        totals = spark.read.parquet(totals_path).where(F.col("window_date").isin(days)
                                                       & F.col("window_start").isin(touched))
        new = top_n(totals, ["window_start"], [F.col("cents").desc(), F.col("account_id").asc()], n)
        new = new.select("window_start", F.col("rank").cast("int").alias("rank"), "account_id",
                         from_cents("cents").alias("total_amount"), "window_date").checkpoint(eager=True)
        if path_exists(spark, top_path):
            old = spark.read.parquet(top_path).where(F.col("window_date").isin(days)
                                                     & F.col("window_start").isin(touched))
        else:
            old = new.limit(0)
        key = ["window_start", "rank"]
        o = old.select(*key, F.col("account_id").alias("o_acc"), F.col("total_amount").alias("o_amt"))
        nw = new.select(*key, F.col("account_id").alias("n_acc"), F.col("total_amount").alias("n_amt"))
        both = o.join(nw, key, "full")
        changed = both.where(~F.col("o_acc").eqNullSafe(F.col("n_acc")) | ~F.col("o_amt").eqNullSafe(F.col("n_amt")))
        retract = changed.where(F.col("o_acc").isNotNull()).select(
            *key, F.col("o_acc").alias("account_id"), F.col("o_amt").alias("total_amount"), F.lit(-1).alias("op"))
        insert = changed.where(F.col("n_acc").isNotNull()).select(
            *key, F.col("n_acc").alias("account_id"), F.col("n_amt").alias("total_amount"), F.lit(1).alias("op"))
        write_changelog(retract.unionByName(insert), changelog_path, batch_id)
        upsert_partitions(new, top_path, key, "window_date")

    writer = rows.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return run_available(writer)


def fold_changelog(spark: SparkSession, changelog_path: str, columns: list[str]) -> DataFrame:
    """Materialize a changelog of +1/-1 rows: the rows whose signed count is positive."""
    log = spark.read.parquet(changelog_path)
    net = log.groupBy(*columns).agg(F.sum("op").alias("_n")).where(F.col("_n") > 0)
    return net.select(*columns)


# --------------------------------------------------------------------------- web log files

def ingest_access_logs(lines: DataFrame, requests_path: str, quarantine_path: str, checkpoint: str):
    """Parse log lines as new files arrive: typed requests partitioned by UTC date and
    quarantined lines, each through an exactly-once file sink (a file is read once,
    also across restarts, by the file source's log in the checkpoint)."""
    from tidewater.sources.weblog import parsed_requests, unparsed_lines
    good = parsed_requests(lines).withColumn("request_date", F.to_date("request_ts"))
    bad = unparsed_lines(lines)
    q1 = run_available(good.writeStream.format("parquet").partitionBy("request_date")
                           .option("path", requests_path).option("checkpointLocation", f"{checkpoint}/requests"))
    q2 = run_available(bad.writeStream.format("parquet").option("path", quarantine_path)
                          .option("checkpointLocation", f"{checkpoint}/quarantine"))
    return q1, q2


# --------------------------------------------------------------------------- latest reading per key

def latest_reading_upsert(readings: DataFrame, table_path: str, checkpoint: str, buckets: int = 64):
    """Upsert each car's latest reading into ``table_path``; a late reading with a
    smaller ts than the stored one does not replace it."""
    spark = readings.sparkSession
    cols = ["car_id", "ts", "speed_kmh", "odometer_m", "fuel_lph"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        from tidewater.streaming.sources import path_exists
        latest = (batch.select(*cols).groupBy("car_id").agg(F.max_by(F.struct(*cols), F.col("ts")).alias("r"))
                       .select("r.*").withColumn("bucket", F.pmod(F.xxhash64("car_id"), F.lit(buckets))))
        if path_exists(spark, table_path):
            stored = spark.read.parquet(table_path).join(latest.select("car_id"), "car_id", "left_semi")
            latest = (stored.select(*latest.columns).unionByName(latest).groupBy("car_id")
                            .agg(F.max_by(F.struct(*latest.columns), F.col("ts")).alias("r")).select("r.*"))
        upsert_partitions(latest, table_path, ["car_id"], "bucket")

    return run_available(readings.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))
