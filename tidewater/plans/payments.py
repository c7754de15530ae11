"""Card-payment jobs over ``card_txns``: deduplication, reports, rankings, ordered
per-account scans, watermarks and samples.

``card_txns`` re-delivers whole rows, so every job first keeps one row per
``txn_id``. One account holds a large share of all rows; per-account ordered
work therefore goes through the chunked scans of :mod:`tidewater.operators.scan`
instead of one window partition per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import trimmed
from tidewater.functions.money import cents, exact_sum, from_cents
from tidewater.functions.time import (MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND,
                                      add_micros, bucket_start, epoch_micros, from_epoch_micros, seconds_between)
from tidewater.operators.patterns import Pattern, match_pattern
from tidewater.operators.ranking import extreme_row, global_ranks, top_n
from tidewater.operators.scan import dense_sequence, fill, neighbour, running_aggregate
from tidewater.sources.tables import account_changes, read_table, transactions

TXN_COLUMNS = ["txn_id", "account_id", "ts", "amount", "currency", "merchant", "channel", "ingest_ts"]


def currency_code(col="currency"):
    """Currency as an ISO code: white space trimmed, upper-cased; null stays null."""
    return F.upper(trimmed(col))


# --------------------------------------------------------------------------- dedup

def txn_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per txn_id; re-delivered copies are identical, so any copy is kept."""
    return transactions(spark, root, TXN_COLUMNS)


DEDUPLICATED_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM card_txns"


def write_deduplicated(spark: SparkSession, root: str, path: str) -> None:
    """Write the deduplicated transactions as Parquet, replacing ``path``."""
    txn_dedup(spark, root).write.mode("overwrite").parquet(path)


# --------------------------------------------------------------------------- reports

def spend_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly spend per account: amount and count per (account, hour of ts)."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "amount"])
    return (t.groupBy("account_id", bucket_start("ts", MICROS_PER_HOUR).alias("log_ts"))
             .agg(exact_sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_txns")))


HOURLY_SPEND_PER_ACCOUNT_SQL = """
SELECT account_id, date_trunc('hour', ts) AS log_ts,
       SUM(CAST(ROUND(amount * 100) AS BIGINT)) / 100.0 AS amount, COUNT(*) AS n_txns
FROM (SELECT DISTINCT txn_id, account_id, ts, amount FROM card_txns) GROUP BY 1, 2
"""


def write_spend_report(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Write the hourly report as table ``table``, replacing its previous contents."""
    report = spend_report(spark, root)
    report.write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def hourly_txn_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per one-hour tumbling window: count, total amount, distinct merchants."""
    t = transactions(spark, root, ["txn_id", "ts", "amount", "merchant"])
    start = bucket_start("ts", MICROS_PER_HOUR)
    out = t.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_txns"), exact_sum("amount").alias("total_amount"),
        F.count_distinct("merchant").alias("n_merchants"))
    return out.select("window_start", add_micros("window_start", MICROS_PER_HOUR).alias("window_end"),
                      "n_txns", "total_amount", "n_merchants")


HOURLY_TXN_STATS_SQL = """
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS n_txns, SUM(CAST(ROUND(amount * 100) AS BIGINT)) / 100.0 AS total_amount,
       COUNT(DISTINCT merchant) AS n_merchants
FROM (SELECT DISTINCT * FROM card_txns) GROUP BY 1, 2
"""


def account_hop_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per account, one-hour windows sliding every 15 minutes: count, total, largest."""
    return hop_windows(transactions(spark, root, ["txn_id", "account_id", "ts", "amount"]))


def hop_windows(t: DataFrame) -> DataFrame:
    """Totals of each hour that starts on a quarter and holds a transaction, from totals of quarters.

    Each window comes from the first quarter in it that has a transaction, together with the quarters after that one, so
    no transaction is copied into its four windows.
    """
    quarter = 15 * MICROS_PER_MINUTE
    sums = t.groupBy("account_id", F.floor(epoch_micros("ts") / quarter).alias("q")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("amount")).alias("c"), F.max("amount").alias("m"))
    by_time = Window.partitionBy("account_id").orderBy("q")
    for k in range(4):  # the window that starts k quarters before q
        span = by_time.rangeBetween(0, 3 - k)
        sums = sums.withColumn(f"w{k}", F.struct((F.col("q") - k).alias("s"), F.sum("n").over(span).alias("n_txns"),
                                                 from_cents(F.sum("c").over(span)).alias("total_amount"), F.max("m").over(span).alias("max_amount")))
    last = F.lag("q").over(by_time)
    out = sums.withColumn("last", last).select("account_id", F.inline(F.filter(
        F.array("w0", "w1", "w2", "w3"), lambda w: F.col("last").isNull() | (F.col("last") < w["s"]))))
    start = from_epoch_micros(F.col("s") * quarter)
    return out.select("account_id", start.alias("window_start"), add_micros(start, MICROS_PER_HOUR).alias("window_end"),
                      "n_txns", "total_amount", "max_amount")


ACCOUNT_HOP_WINDOWS_SQL = """
WITH t AS (SELECT DISTINCT txn_id, account_id, ts, amount FROM card_txns),
s AS (SELECT t.*, time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL 15 MINUTE * k AS window_start
      FROM t, range(0, 4) r(k))
SELECT account_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, COUNT(*) AS n_txns,
       SUM(CAST(ROUND(amount * 100) AS BIGINT)) / 100.0 AS total_amount, MAX(amount) AS max_amount
FROM s GROUP BY 1, 2
"""


def spend_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """Totals by (channel, currency code), by channel, and overall, in one rollup."""
    t = transactions(spark, root, ["txn_id", "channel", "currency", "amount"])
    t = t.withColumn("code", currency_code())
    out = t.rollup("channel", "code").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n_txns"),
        exact_sum("amount").alias("total_amount"))
    return out.select("channel", F.col("code").alias("currency"), F.col("level").cast("int").alias("level"),
                      "n_txns", "total_amount")


SPEND_GROUPING_SETS_SQL = """
SELECT channel, code AS currency, CAST(GROUPING(channel, code) AS INTEGER) AS level, COUNT(*) AS n_txns,
       SUM(CAST(ROUND(amount * 100) AS BIGINT)) / 100.0 AS total_amount
FROM (SELECT DISTINCT txn_id, channel, upper(trim(currency)) AS code, amount FROM card_txns)
GROUP BY ROLLUP (channel, code)
"""


def stream_union_filter(spark: SparkSession, root: str) -> DataFrame:
    """Union of large point-of-sale payments and small online payments."""
    t = transactions(spark, root, ["txn_id", "account_id", "channel", "amount", "ts"])
    pos = t.where((F.col("channel") == "pos") & (F.col("amount") > 2))
    online = t.where((F.col("channel") == "online") & (F.col("amount") < 2))
    return pos.unionByName(online)


UNION_OF_FILTERED_PAYMENTS_SQL = """
SELECT txn_id, account_id, channel, amount, ts FROM (SELECT DISTINCT * FROM card_txns)
WHERE (channel = 'pos' AND amount > 2) OR (channel = 'online' AND amount < 2)
"""


# --------------------------------------------------------------------------- per-account aggregates

def above_average_txns(spark: SparkSession, root: str) -> DataFrame:
    """Transactions larger than ten times their account's mean amount."""
    t = transactions(spark, root, ["txn_id", "account_id", "amount"])
    avg = t.groupBy("account_id").agg(F.avg("amount").alias("avg_amount"))
    return (t.join(avg, "account_id").where(F.col("amount") > 10 * F.col("avg_amount"))
             .select("txn_id", "account_id", "amount", "avg_amount"))


ABOVE_AVERAGE_TXNS_SQL = """
WITH t AS (SELECT DISTINCT txn_id, account_id, amount FROM card_txns),
a AS (SELECT account_id, AVG(amount) AS avg_amount FROM t GROUP BY 1)
SELECT t.txn_id, t.account_id, t.amount, a.avg_amount FROM t JOIN a USING (account_id)
WHERE t.amount > 10 * a.avg_amount
"""


def largest_txn_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Per account its largest transaction; ties to the earliest ts, then smallest txn_id."""
    t = transactions(spark, root, ["txn_id", "account_id", "amount", "ts"])
    ordering = F.struct(F.col("amount"), -epoch_micros("ts"), -F.col("txn_id"))
    return extreme_row(t, ["account_id"], ["txn_id", "amount", "ts"], ordering)


LARGEST_TXN_PER_ACCOUNT_SQL = """
SELECT account_id, txn_id, amount, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, ts, txn_id) AS rn
  FROM (SELECT DISTINCT txn_id, account_id, amount, ts FROM card_txns)) WHERE rn = 1
"""


def account_spend_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Accounts ranked by total spend: rank, dense rank, percent rank, cumulative share."""
    t = transactions(spark, root, ["txn_id", "account_id", "amount"])
    totals = t.groupBy("account_id").agg(F.sum(cents("amount")).alias("_cents"))
    ranked = global_ranks(totals, "_cents", descending=True)
    return ranked.select("account_id", from_cents("_cents").alias("total"), "rnk", "dense", "pct", "cume")


ACCOUNT_SPEND_RANKS_SQL = """
WITH a AS (SELECT account_id, SUM(CAST(ROUND(amount * 100) AS BIGINT)) AS c
           FROM (SELECT DISTINCT txn_id, account_id, amount FROM card_txns) GROUP BY 1)
SELECT account_id, c / 100.0 AS total,
       CAST(rank() OVER (ORDER BY c DESC) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (ORDER BY c DESC) AS INTEGER) AS dense,
       CASE WHEN COUNT(*) OVER () > 1 THEN percent_rank() OVER (ORDER BY c DESC) ELSE 0.0 END AS pct,
       cume_dist() OVER (ORDER BY c DESC) AS cume
FROM a
"""


def top_merchants_per_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the three merchants with the highest total; ties by merchant name."""
    t = transactions(spark, root, ["txn_id", "channel", "merchant", "amount"]).where(F.col("merchant").isNotNull())
    agg = t.groupBy("channel", "merchant").agg(F.sum(cents("amount")).alias("_cents"),
                                              F.count(F.lit(1)).alias("n_txns"))
    top = top_n(agg, ["channel"], [F.col("_cents").desc(), F.col("merchant").asc()], 3)
    return top.select("channel", F.col("rank").cast("int").alias("rank"), "merchant",
                      from_cents("_cents").alias("total_amount"), "n_txns")


TOP_MERCHANTS_PER_CHANNEL_SQL = """
WITH m AS (SELECT channel, merchant, SUM(CAST(ROUND(amount * 100) AS BIGINT)) AS c, COUNT(*) AS n_txns
           FROM (SELECT DISTINCT txn_id, channel, merchant, amount FROM card_txns WHERE merchant IS NOT NULL)
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY c DESC, merchant COLLATE "binary") AS rank FROM m)
SELECT channel, CAST(rank AS INTEGER) AS rank, merchant, c / 100.0 AS total_amount, n_txns FROM r WHERE rank <= 3
"""


def hourly_top_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Per one-hour window, the five accounts with the highest total (ties to smaller id)."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "amount"])
    agg = t.groupBy(bucket_start("ts", MICROS_PER_HOUR).alias("window_start"), "account_id").agg(
        F.sum(cents("amount")).alias("_cents"))
    top = top_n(agg, ["window_start"], [F.col("_cents").desc(), F.col("account_id").asc()], 5)
    return top.select("window_start", F.col("rank").cast("int").alias("rank"), "account_id",
                      from_cents("_cents").alias("total_amount"))


HOURLY_TOP_ACCOUNTS_SQL = """
WITH a AS (SELECT date_trunc('hour', ts) AS window_start, account_id, SUM(CAST(ROUND(amount * 100) AS BIGINT)) AS c
           FROM (SELECT DISTINCT txn_id, account_id, ts, amount FROM card_txns) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY c DESC, account_id) AS rank FROM a)
SELECT window_start, CAST(rank AS INTEGER) AS rank, account_id, c / 100.0 AS total_amount FROM r WHERE rank <= 5
"""


# --------------------------------------------------------------------------- ordered per-account scans

ORDER = ["ts", "txn_id"]


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per account, running total and count after each transaction in (ts, txn_id) order."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "amount"])
    out = running_aggregate(t, ["account_id"], ORDER, {
        "_run_cents": ("sum", cents("amount")), "running_count": ("sum", F.lit(1).cast("long"))})
    return out.select("txn_id", "account_id", "ts", "amount", from_cents("_run_cents").alias("running_total"),
                      "running_count")


RUNNING_TOTALS_SQL = """
SELECT txn_id, account_id, ts, amount,
       SUM(CAST(ROUND(amount * 100) AS BIGINT)) OVER w / 100.0 AS running_total,
       COUNT(*) OVER w AS running_count
FROM (SELECT DISTINCT txn_id, account_id, ts, amount FROM card_txns)
WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def txn_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the previous transaction and the gap to it in seconds."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts"])
    out = neighbour(t, ["account_id"], ORDER, ["txn_id", "ts"], "previous")
    return out.select("txn_id", "account_id", "ts", "prev_txn_id", "prev_ts",
                      seconds_between("prev_ts", "ts").alias("gap_seconds"))


TXN_GAPS_SQL = """
SELECT txn_id, account_id, ts, prev_txn_id, prev_ts, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_seconds
FROM (SELECT txn_id, account_id, ts,
             lag(txn_id) OVER w AS prev_txn_id, lag(ts) OVER w AS prev_ts
      FROM (SELECT DISTINCT txn_id, account_id, ts FROM card_txns)
      WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id))
"""


def account_ttl_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-account counters whose state expires after more than 24 idle hours."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts"])
    g = neighbour(t, ["account_id"], ORDER, ["ts"], "previous")
    restart = (F.col("prev_ts").isNull()
               | (epoch_micros("ts") - epoch_micros("prev_ts") > 24 * MICROS_PER_HOUR))
    g = g.withColumn("_restart", restart)
    n = running_aggregate(g, ["account_id"], ORDER, {"_n": ("sum", F.lit(1).cast("long"))}, stats_from=t)
    f = fill(n, ["account_id"], ORDER, {"_life_start": F.when(F.col("_restart"), F.col("_n"))}, stats_from=t)
    return f.select("txn_id", "account_id", "ts", (F.col("_n") - F.col("_life_start") + 1).alias("count_in_life"))


ACCOUNT_TTL_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT txn_id, account_id, ts FROM card_txns),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 86400000000
                     THEN 1 ELSE 0 END AS restart
      FROM t WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id)),
l AS (SELECT *, SUM(restart) OVER (PARTITION BY account_id ORDER BY ts, txn_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS life FROM g)
SELECT txn_id, account_id, ts,
       row_number() OVER (PARTITION BY account_id, life ORDER BY ts, txn_id) AS count_in_life FROM l
"""


def fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    """A transaction under 1.00 followed, as the account's next one, by one over 500.00 within a minute."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "amount"])
    nxt = neighbour(t, ["account_id"], ORDER, ["txn_id", "ts", "amount"], "next")
    hit = ((F.col("amount") < 1.0) & (F.col("next_amount") > 500.0)
           & (epoch_micros("next_ts") - epoch_micros("ts") < 60 * MICROS_PER_SECOND))
    return nxt.where(hit).select("account_id", F.col("txn_id").alias("small_txn_id"),
                                 F.col("next_txn_id").alias("large_txn_id"), F.col("ts").alias("small_ts"),
                                 F.col("next_ts").alias("large_ts"), F.col("next_amount").alias("amount"))


FRAUD_ALERTS_SQL = """
SELECT account_id, txn_id AS small_txn_id, nid AS large_txn_id, ts AS small_ts, nts AS large_ts, namt AS amount
FROM (SELECT *, lead(txn_id) OVER w AS nid, lead(ts) OVER w AS nts, lead(amount) OVER w AS namt
      FROM (SELECT DISTINCT txn_id, account_id, ts, amount FROM card_txns)
      WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id))
WHERE amount < 1.0 AND namt > 500.0 AND epoch_us(nts) - epoch_us(ts) < 60000000
"""


def rolling_hour_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction, its account's spend and count over [ts - 1 hour, ts].

    Running sums per (account, ts) give the spend up to each instant; the spend
    before ``ts - 1 hour`` comes from an as-of lookup into the same running
    sums, so the frame needs no pairwise self-join.
    """
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "amount"])
    per_ts = t.groupBy("account_id", "ts").agg(F.sum(cents("amount")).alias("_c"), F.count(F.lit(1)).alias("_n"))
    cum = running_aggregate(per_ts, ["account_id"], ["ts"], {"_cc": ("sum", F.col("_c")), "_cn": ("sum", F.col("_n"))})
    data = cum.select("account_id", F.col("ts").alias("_t"), F.lit(1).alias("_side"),
                      F.struct("_cc", "_cn").alias("_cum"), F.lit(None).cast("timestamp_ntz").alias("_q"))
    # A query row at ts - 1h sorts before data rows of the same instant: they stay inside the frame.
    queries = cum.select("account_id", add_micros("ts", -MICROS_PER_HOUR).alias("_t"), F.lit(0).alias("_side"),
                         F.lit(None).cast("struct<_cc:bigint,_cn:bigint>").alias("_cum"), F.col("ts").alias("_q"))
    looked = fill(data.unionByName(queries), ["account_id"], ["_t", "_side"], {"_before": F.col("_cum")})
    before = looked.where(F.col("_q").isNotNull()).select(
        "account_id", F.col("_q").alias("ts"), F.col("_before._cc").alias("_bc"), F.col("_before._cn").alias("_bn"))
    window = cum.join(before, ["account_id", "ts"]).select(
        "account_id", "ts", (F.col("_cc") - F.coalesce("_bc", F.lit(0))).alias("_wc"),
        (F.col("_cn") - F.coalesce("_bn", F.lit(0))).alias("n_1h"))
    return t.join(window, ["account_id", "ts"]).select(
        "txn_id", "account_id", "ts", from_cents("_wc").alias("spend_1h"), "n_1h")


ROLLING_HOUR_SPEND_SQL = """
WITH t AS (SELECT DISTINCT txn_id, account_id, ts, amount FROM card_txns)
SELECT txn_id, account_id, ts,
       SUM(CAST(ROUND(amount * 100) AS BIGINT)) OVER w / 100.0 AS spend_1h, COUNT(*) OVER w AS n_1h
FROM t WINDOW w AS (PARTITION BY account_id ORDER BY ts
                    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
"""


def txn_sequence_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Dense sequence numbers from 0 in (ts, txn_id) order, computed without a global sort task."""
    t = transactions(spark, root, ["txn_id", "ts"])
    return dense_sequence(t, ORDER, "seq").select("txn_id", "seq")


TXN_SEQUENCE_NUMBERS_SQL = """
SELECT txn_id, row_number() OVER (ORDER BY ts, txn_id) - 1 AS seq FROM (SELECT DISTINCT txn_id, ts FROM card_txns)
"""


def late_txn_side_output(spark: SparkSession, root: str) -> DataFrame:
    """Transactions behind a five-minute bounded out-of-order watermark, in arrival order."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "ingest_ts"])
    seen = running_aggregate(t, [], ["ingest_ts", "txn_id"], {"_max_before": ("max", F.col("ts"))}, inclusive=False)
    wm = seen.withColumn("watermark_ts", add_micros("_max_before", -5 * MICROS_PER_MINUTE))
    return wm.where(F.col("ts") <= F.col("watermark_ts")).select("txn_id", "account_id", "ts", "ingest_ts",
                                                                 "watermark_ts")


LATE_TXN_SIDE_OUTPUT_SQL = """
SELECT txn_id, account_id, ts, ingest_ts, wm AS watermark_ts FROM (
  SELECT *, MAX(ts) OVER (ORDER BY ingest_ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 5 MINUTE AS wm
  FROM (SELECT DISTINCT txn_id, account_id, ts, ingest_ts FROM card_txns))
WHERE ts <= wm
"""


# --------------------------------------------------------------------------- sampling and profiling

def sample_transactions(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` distinct rows (all if fewer), uniformly without replacement.

    Each row gets a seeded 64-bit hash of its id as a random key and the ``n``
    smallest keys win: every row has the same chance, the same seed gives the
    same sample, and Spark takes the ``n`` smallest per task before merging.
    """
    keyed = df.withColumn("_key", F.xxhash64(F.col("txn_id"), F.lit(seed)))
    return keyed.orderBy("_key", "txn_id").limit(n).drop("_key")


def txn_sample_fixed(spark: SparkSession, root: str) -> DataFrame:
    """A uniform sample of exactly 1,000 distinct transactions (seed 42)."""
    return sample_transactions(transactions(spark, root, TXN_COLUMNS), 1000, 42)


def column_summary(df: DataFrame, moments: tuple[str, ...] = ()) -> DataFrame:
    """Profile of every column: nulls, distinct values, string lengths, numeric moments.

    One aggregate pass computes every statistic; the results are then turned
    into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"n{i}"), F.count_distinct(c).alias(f"d{i}")]
        if f.dataType.typeName() == "string":
            aggs += [F.sum(F.when(c == "", 1).otherwise(0)).alias(f"e{i}"), F.min(F.length(c)).alias(f"lo{i}"),
                     F.max(F.length(c)).alias(f"hi{i}")]
        if f.name in moments:
            aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    stats = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        is_str = f.dataType.typeName() == "string"
        has_m = f.name in moments
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.col("n_rows").alias("n_rows"),
            F.col(f"n{i}").cast("long").alias("n_nulls"), F.col(f"d{i}").cast("long").alias("n_distinct"),
            (F.col(f"e{i}").cast("long") if is_str else F.lit(None).cast("long")).alias("n_empty"),
            (F.col(f"lo{i}").cast("int") if is_str else F.lit(None).cast("int")).alias("min_length"),
            (F.col(f"hi{i}").cast("int") if is_str else F.lit(None).cast("int")).alias("max_length"),
            (F.col(f"m{i}") if has_m else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"s{i}") if has_m else F.lit(None).cast("double")).alias("stddev")))
    return stats.select(F.inline(F.array(*rows)))


def column_summary_txns(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of card_txns as stored (copies included); moments for amount."""
    return column_summary(read_table(spark, root, "card_txns", TXN_COLUMNS), moments=("amount",))


def _summary_sql() -> str:
    parts = []
    for name in TXN_COLUMNS:
        is_str = name in ("currency", "merchant", "channel")
        parts.append(
            f"SELECT '{name}' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT({name}) AS n_nulls, "
            f"COUNT(DISTINCT {name}) AS n_distinct, "
            + (f"SUM(CASE WHEN {name} = '' THEN 1 ELSE 0 END) AS n_empty, CAST(MIN(length({name})) AS INTEGER) AS "
               f"min_length, CAST(MAX(length({name})) AS INTEGER) AS max_length, "
               if is_str else "CAST(NULL AS BIGINT) AS n_empty, CAST(NULL AS INTEGER) AS min_length, "
               "CAST(NULL AS INTEGER) AS max_length, ")
            + (f"AVG({name}) AS mean, STDDEV_SAMP({name}) AS stddev" if name == "amount"
               else "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev")
            + " FROM card_txns")
    return "\nUNION ALL\n".join(parts)


COLUMN_SUMMARY_TXNS_SQL = _summary_sql()


def table_checksum(df: DataFrame) -> DataFrame:
    """Row count and an order-free checksum: the exact sum of a 64-bit hash of every row.

    The hash skips nulls, so which columns are null is hashed too.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(h).cast("decimal(38,0)").alias("checksum"))


def table_checksum_txns(spark: SparkSession, root: str) -> DataFrame:
    """Row count and order-free checksum of card_txns, to compare copies of the table."""
    return table_checksum(read_table(spark, root, "card_txns", TXN_COLUMNS))


# --------------------------------------------------------------------------- partitioned export

def export_partitioned(df: DataFrame, path: str) -> None:
    """Write transactions partitioned by UTC day and currency code.

    Dynamic overwrite replaces only the partitions present in ``df``; a null or
    empty code goes to the default partition. Rebalancing splits a large partition over several tasks.
    """
    code = F.upper(trimmed("currency"))
    out = (df.withColumn("day", F.to_date("ts"))
             .withColumn("currency_part", F.when(code == "", F.lit(None)).otherwise(code)))
    (out.hint("rebalance", "day", "currency_part").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("day", "currency_part").parquet(path))


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows and total amount per written partition, read back from ``path``."""
    back = spark.read.parquet(path)
    return back.groupBy("day", "currency_part").agg(F.count(F.lit(1)).alias("n_rows"),
                                                    exact_sum("amount").alias("total_amount"))


def partitioned_txn_export(spark: SparkSession, root: str) -> DataFrame:
    """Export deduplicated transactions partitioned by day and currency, then count them back."""
    from tidewater.session import scratch_path
    path = scratch_path(spark, "txn-export")
    export_partitioned(txn_dedup(spark, root), path)
    return partition_counts(spark, path).select(F.col("day").cast("date").alias("day"), "currency_part",
                                                "n_rows", "total_amount")


PARTITIONED_TXN_EXPORT_SQL = """
SELECT CAST(ts AS DATE) AS day, NULLIF(upper(trim(currency)), '') AS currency_part, COUNT(*) AS n_rows,
       SUM(CAST(ROUND(amount * 100) AS BIGINT)) / 100.0 AS total_amount
FROM (SELECT DISTINCT * FROM card_txns) GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- sessions and late firings

ONLINE_GAP_MINUTES = 30
OTHER_GAP_MINUTES = 10


def dynamic_gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per account, sessions whose gap depends on each transaction's channel.

    A transaction spans [ts, ts + g) (g = 30 minutes online, 10 otherwise) and
    joins the current session when its ts is no later than the largest end of
    the earlier transactions, which is exactly the current session's end.
    """
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "amount", "channel"])
    gap = F.when(F.col("channel") == "online", ONLINE_GAP_MINUTES).otherwise(OTHER_GAP_MINUTES) * MICROS_PER_MINUTE
    t = t.withColumn("_end", add_micros("ts", gap))
    ends = running_aggregate(t, ["account_id"], ORDER, {"_open_until": ("max", F.col("_end"))}, inclusive=False)
    ends = ends.withColumn("_new", (F.col("_open_until").isNull() | (F.col("ts") > F.col("_open_until"))).cast("long"))
    sid = running_aggregate(ends, ["account_id"], ORDER, {"_session": ("sum", F.col("_new"))}, stats_from=t)
    out = sid.groupBy("account_id", "_session").agg(
        F.min("ts").alias("session_start"), F.max("_end").alias("session_end"), F.count(F.lit(1)).alias("n_txns"),
        exact_sum("amount").alias("total_amount"))
    return out.select("account_id", "session_start", "session_end", "n_txns", "total_amount")


DYNAMIC_GAP_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT txn_id, account_id, ts, amount, channel FROM card_txns),
e AS (SELECT *, ts + CASE WHEN channel = 'online' THEN INTERVAL 30 MINUTE ELSE INTERVAL 10 MINUTE END AS e FROM t),
o AS (SELECT *, MAX(e) OVER (PARTITION BY account_id ORDER BY ts, txn_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_until FROM e),
s AS (SELECT *, SUM(CASE WHEN open_until IS NULL OR ts > open_until THEN 1 ELSE 0 END) OVER (
        PARTITION BY account_id ORDER BY ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT account_id, MIN(ts) AS session_start, MAX(e) AS session_end, COUNT(*) AS n_txns,
       SUM(CAST(ROUND(amount * 100) AS BIGINT)) / 100.0 AS total_amount FROM s GROUP BY account_id, sid
"""

WATERMARK_DELAY_MINUTES = 5
ALLOWED_LATENESS_MINUTES = 60


def allowed_lateness_refires(spark: SparkSession, root: str) -> DataFrame:
    """Hourly transaction windows with allowed lateness: one firing when the watermark
    passes the window end, then one more for every late row arriving within one hour.

    The watermark before a transaction is the largest ts of earlier arrivals
    (ingest_ts, txn_id order) minus five minutes. Rows arriving while the
    watermark is below the window end are on time; rows arriving while it is
    within the allowed lateness each fire the window again with every row
    counted so far; later rows are dropped. Windows the watermark never passes
    fire once at the end of input. Columns: window_start, firing (1, 2, ...),
    trigger ('on_time', 'end_of_input' or 'late'), n_txns, total_amount.
    """
    t = transactions(spark, root, ["txn_id", "ts", "amount", "ingest_ts"])
    arrival = ["ingest_ts", "txn_id"]
    seen = running_aggregate(t, [], arrival, {"_max_before": ("max", F.col("ts"))}, inclusive=False)
    last_wm = t.agg(F.max("ts")).first()[0]
    start = bucket_start("ts", MICROS_PER_HOUR)
    wm = add_micros("_max_before", -WATERMARK_DELAY_MINUTES * MICROS_PER_MINUTE)
    rows = seen.select("txn_id", "ts", "amount", "ingest_ts", start.alias("window_start"),
                       add_micros(start, MICROS_PER_HOUR).alias("_end"), wm.alias("_wm"))
    on_time = F.col("_wm").isNull() | (F.col("_wm") < F.col("_end"))
    late_ok = ~on_time & (F.col("_wm") < add_micros("_end", ALLOWED_LATENESS_MINUTES * MICROS_PER_MINUTE))
    rows = rows.withColumn("_on", on_time).withColumn("_late", late_ok)
    first = rows.where("_on").groupBy("window_start", "_end").agg(
        F.count(F.lit(1)).alias("_n0"), F.sum(cents("amount")).alias("_c0"))
    final_wm = add_micros(F.lit(last_wm).cast("timestamp_ntz"), -WATERMARK_DELAY_MINUTES * MICROS_PER_MINUTE)
    first_out = first.select("window_start", F.lit(1).cast("long").alias("firing"),
                             F.when(final_wm >= F.col("_end"), "on_time").otherwise("end_of_input").alias("trigger"),
                             F.col("_n0").alias("n_txns"), from_cents("_c0").alias("total_amount"))
    late = rows.where("_late").select("window_start", "txn_id", "ingest_ts", "amount")
    late = running_aggregate(late, ["window_start"], arrival, {
        "_k": ("sum", F.lit(1).cast("long")), "_kc": ("sum", cents("amount"))})
    late = late.join(first, "window_start", "left")
    late_out = late.select(
        "window_start", (F.when(F.col("_n0").isNull(), 0).otherwise(1) + F.col("_k")).alias("firing"),
        F.lit("late").alias("trigger"), (F.coalesce("_n0", F.lit(0)) + F.col("_k")).alias("n_txns"),
        from_cents(F.coalesce("_c0", F.lit(0)) + F.col("_kc")).alias("total_amount"))
    return first_out.unionByName(late_out)


ALLOWED_LATENESS_REFIRES_SQL = """
WITH t AS (SELECT DISTINCT txn_id, ts, amount, ingest_ts FROM card_txns),
w AS (SELECT *, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS e,
             MAX(ts) OVER (ORDER BY ingest_ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 MINUTE AS wm FROM t),
c AS (SELECT *, wm IS NULL OR wm < e AS on_time, wm >= e AND wm < e + INTERVAL 60 MINUTE AS late_ok FROM w),
f AS (SELECT window_start, e, COUNT(*) AS n0, SUM(CAST(ROUND(amount * 100) AS BIGINT)) AS c0 FROM c WHERE on_time
      GROUP BY 1, 2),
l AS (SELECT window_start, COUNT(*) OVER x AS k, SUM(CAST(ROUND(amount * 100) AS BIGINT)) OVER x AS kc
      FROM c WHERE late_ok
      WINDOW x AS (PARTITION BY window_start ORDER BY ingest_ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT window_start, CAST(1 AS BIGINT) AS firing,
       CASE WHEN (SELECT MAX(ts) FROM t) - INTERVAL 5 MINUTE >= e THEN 'on_time' ELSE 'end_of_input' END AS trigger,
       n0 AS n_txns, c0 / 100.0 AS total_amount FROM f
UNION ALL
SELECT l.window_start, CASE WHEN f.n0 IS NULL THEN 0 ELSE 1 END + k AS firing, 'late' AS trigger,
       COALESCE(f.n0, 0) + k AS n_txns, (COALESCE(f.c0, 0) + kc) / 100.0 AS total_amount
FROM l LEFT JOIN f ON l.window_start = f.window_start
"""


SPLIT_LIMIT_CENTS = 50_000


def split_payment_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Payments of at most 500.00 each that together exceed 500.00 within an hour.

    Refunds and larger payments are left out before the search. An alert takes payments for as long as their sum stays
    within the limit, and then the one that exceeds it.
    """
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "amount"]).withColumn("cents", cents("amount"))
    t = t.where((F.col("cents") > 0) & (F.col("cents") <= SPLIT_LIMIT_CENTS))
    pattern = (Pattern.begin("within", F.lit(True)).one_or_more().given(lambda total, amount: total + amount <= SPLIT_LIMIT_CENTS)
               .next("over", F.lit(True)).given(lambda total, amount: total + amount > SPLIT_LIMIT_CENTS)
               .remembering(F.col("cents"), 0, lambda total, amount: total + amount).within(MICROS_PER_HOUR - 1))
    # The pattern knows events by their id: with the amount beside it, a match can be added up.
    event = t.select("account_id", "ts", "txn_id", "cents", F.struct("txn_id", "cents").alias("payment"))
    found = match_pattern(event, ["account_id"], ["ts", "txn_id"], "payment", "ts", pattern).where(F.col("kind") == "match")
    parts, last = F.col("within_ids"), F.col("over_ids")[0]
    total = F.aggregate(parts, last["cents"], lambda a, p: a + p["cents"])
    return found.select("account_id", parts[0]["txn_id"].alias("first_txn_id"), last["txn_id"].alias("last_txn_id"),
                        F.col("within_ts")[0].alias("first_ts"), F.col("over_ts")[0].alias("last_ts"),
                        (F.size(parts) + 1).cast("long").alias("n_txns"), from_cents(total).alias("total_amount"))


def refund_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Set each refund off against the account's oldest charges that are not yet refunded, per currency.

    Lay all charges of an account end to end. Refunds then use up that line from its start, and never get past the
    charges made so far: with running sums C of charges and R of refunds, a refund ends at R plus the least C - R up to it, or
    at R if no earlier refund went short. The ends of charges and refunds cut the line into pieces, each of which belongs to
    one charge and one refund.
    """
    key = ["account_id", "currency"]
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "currency", "amount"])
    t = t.select("txn_id", "account_id", "ts", F.upper(trimmed("currency")).alias("currency"), cents("amount").alias("cents"))
    sums = running_aggregate(t, key, ORDER, {"charged": ("sum", F.greatest("cents", F.lit(0))), "refunded": ("sum", F.greatest(-F.col("cents"), F.lit(0)))})
    is_refund = F.col("cents") < 0
    short = F.when(is_refund, F.col("charged") - F.col("refunded"))
    sums = running_aggregate(sums, key, ORDER, {"short": ("min", short)}, inclusive=False, stats_from=t)
    none_yet = F.least(F.coalesce("short", F.lit(0)), F.lit(0))
    ends = sums.withColumns({"begin": F.col("refunded") + F.col("cents") + none_yet, "end": F.col("refunded") + F.least(none_yet, F.col("charged") - F.col("refunded"))})
    refunds = ends.where(is_refund)
    cuts = (sums.where(F.col("cents") > 0).select(*key, F.col("charged").alias("at"), F.col("txn_id").alias("charge"), F.lit(None).cast("long").alias("refund"))
            .unionByName(refunds.where("end > begin").select(*key, F.col("end").alias("at"), F.lit(None).cast("long").alias("charge"), F.col("txn_id").alias("refund")))
            .groupBy(*key, "at").agg(F.max("charge").alias("charge"), F.max("refund").alias("refund")))
    pieces = neighbour(cuts, key, ["at"], ["at"], "previous")
    pieces = fill(pieces, key, ["at"], {"charge_id": F.col("charge"), "refund_id": F.col("refund")}, "backward", stats_from=cuts)
    paid_back = pieces.where(F.col("refund_id").isNotNull()).select(
        "refund_id", "charge_id", *key, (F.col("at") - F.coalesce("prev_at", F.lit(0))).alias("cents"))
    rest = refunds.select(F.col("txn_id").alias("refund_id"), F.lit(None).cast("long").alias("charge_id"), *key, (-F.col("cents") - (F.col("end") - F.col("begin"))).alias("cents"))
    return paid_back.unionByName(rest.where(F.col("cents") > 0)).select("refund_id", "charge_id", *key, from_cents("cents").alias("amount"))
