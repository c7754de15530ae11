"""Account changelog jobs: current snapshot, version history, tier counts, and
transactions enriched by the account or exchange rate in force (as-of joins),
interval and window joins, and outer joins of both feeds.

``account_changes`` is an upsert log (I, U, D) ordered per account by
``(changed_at, change_id)``; rows equal in ``change_id`` are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import trimmed
from tidewater.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, add_micros, bucket_start
from tidewater.operators.ranking import extreme_row
from tidewater.operators.scan import neighbour
from tidewater.operators.temporal import asof_join, interval_join
from tidewater.sources.tables import account_changes, read_table, transactions

PROFILE = ["owner_name", "email", "tier", "credit_limit", "country"]
def change_order():
    return F.struct(F.col("changed_at"), F.col("change_id"))


def last_changes(changes: DataFrame) -> DataFrame:
    """Each account's latest change by (changed_at, change_id), whatever its op."""
    cols = ["change_id", "op", "changed_at"] + PROFILE
    return extreme_row(changes, ["account_id"], cols, change_order())


def account_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current account table: the last change of every account unless it is a delete."""
    last = last_changes(account_changes(spark, root)).where(F.col("op") != "D")
    return last.select("account_id", *PROFILE, F.col("change_id").alias("last_change_id"),
                       F.col("changed_at").alias("last_changed_at"))


LAST_CHANGE_SQL = """
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
                        FROM (SELECT DISTINCT * FROM account_changes)) WHERE rn = 1)
"""

ACCOUNT_SNAPSHOT_SQL = "WITH " + LAST_CHANGE_SQL + """
SELECT account_id, owner_name, email, tier, credit_limit, country, change_id AS last_change_id,
       changed_at AS last_changed_at FROM last WHERE op <> 'D'
"""


def account_versions(spark: SparkSession, root: str) -> DataFrame:
    """Version history: each non-delete change valid until the account's next change."""
    ch = account_changes(spark, root, ["change_id", "account_id", "op", "changed_at", "tier", "credit_limit",
                                       "country"])
    nxt = neighbour(ch, ["account_id"], ["changed_at", "change_id"], ["changed_at"], "next")
    return nxt.where(F.col("op") != "D").select(
        "account_id", "change_id", F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"), "tier", "credit_limit", "country")


ACCOUNT_VERSIONS_SQL = """
SELECT account_id, change_id, changed_at AS valid_from, valid_to, tier, credit_limit, country FROM (
  SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at, change_id) AS valid_to
  FROM (SELECT DISTINCT * FROM account_changes)) WHERE op <> 'D'
"""


def account_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live accounts per tier (null tier is its own group), from the current snapshot."""
    return account_snapshot(spark, root).groupBy("tier").agg(F.count(F.lit(1)).alias("n_accounts"))


ACCOUNT_TIER_COUNTS_SQL = "WITH " + LAST_CHANGE_SQL + """
SELECT tier, COUNT(*) AS n_accounts FROM last WHERE op <> 'D' GROUP BY 1
"""


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose account never appears in the changelog."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "amount"])
    known = read_table(spark, root, "account_changes", ["account_id"])
    return t.join(known, "account_id", "left_anti").select("txn_id", "account_id", "ts", "amount")


ORPHAN_TRANSACTIONS_SQL = """
SELECT txn_id, account_id, ts, amount FROM (SELECT DISTINCT txn_id, account_id, ts, amount FROM card_txns) t
WHERE NOT EXISTS (SELECT 1 FROM account_changes c WHERE c.account_id = t.account_id)
"""


def account_activity_full_join(spark: SparkSession, root: str) -> DataFrame:
    """Per account, transaction and change counts; accounts on one side only are kept."""
    t = transactions(spark, root, ["txn_id", "account_id"]).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_txns"))
    c = account_changes(spark, root, ["change_id", "account_id"]).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_changes"))
    return t.join(c, "account_id", "full").select("account_id", "n_txns", "n_changes")


ACCOUNT_ACTIVITY_FULL_JOIN_SQL = """
SELECT COALESCE(t.account_id, c.account_id) AS account_id, t.n_txns, c.n_changes
FROM (SELECT account_id, COUNT(*) AS n_txns FROM (SELECT DISTINCT txn_id, account_id FROM card_txns) GROUP BY 1) t
FULL OUTER JOIN (SELECT account_id, COUNT(*) AS n_changes FROM (SELECT DISTINCT change_id, account_id
                 FROM account_changes) GROUP BY 1) c ON t.account_id = c.account_id
"""


def txn_account_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with their account's current profile (left join; null when none)."""
    t = transactions(spark, root, ["txn_id", "account_id", "amount"])
    current = last_changes(account_changes(spark, root, ["change_id", "account_id", "op", "changed_at"] + PROFILE))
    current = current.where(F.col("op") != "D").select("account_id", "tier", "country", F.lit(True).alias("_p"))
    out = t.join(current, "account_id", "left")
    return out.select("txn_id", "account_id", "amount", "tier", "country",
                      F.coalesce(F.col("_p"), F.lit(False)).alias("has_profile"))


TXN_ACCOUNT_LOOKUP_SQL = "WITH " + LAST_CHANGE_SQL + """
SELECT t.txn_id, t.account_id, t.amount, l.tier, l.country, l.account_id IS NOT NULL AS has_profile
FROM (SELECT DISTINCT txn_id, account_id, amount FROM card_txns) t
LEFT JOIN (SELECT * FROM last WHERE op <> 'D') l ON t.account_id = l.account_id
"""


def txn_account_asof(spark: SparkSession, root: str) -> DataFrame:
    """Transactions enriched with the account version in force at their event time (inner)."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "amount"])
    ch = account_changes(spark, root, ["change_id", "account_id", "op", "changed_at", "tier", "credit_limit",
                                       "country"])
    j = asof_join(t, ch, ["account_id"], "ts", "changed_at", ["change_id", "op", "tier", "credit_limit", "country"],
                  left_tiebreak=["txn_id"], right_tiebreak=["change_id"], prefix="v_")
    j = j.where(F.col("v_change_id").isNotNull() & (F.col("v_op") != "D"))
    return j.select("txn_id", "account_id", "ts", "amount", F.col("v_tier").alias("tier"),
                    F.col("v_credit_limit").alias("credit_limit"), F.col("v_country").alias("country"),
                    F.col("v_change_id").alias("version_change_id"))


TXN_ACCOUNT_ASOF_SQL = """
WITH t AS (SELECT DISTINCT txn_id, account_id, ts, amount FROM card_txns),
c AS (SELECT DISTINCT * FROM account_changes),
m AS (SELECT t.*, c.op, c.tier, c.credit_limit, c.country, c.change_id,
             row_number() OVER (PARTITION BY t.txn_id ORDER BY c.changed_at DESC, c.change_id DESC) AS rn
      FROM t JOIN c ON t.account_id = c.account_id AND c.changed_at <= t.ts)
SELECT txn_id, account_id, ts, amount, tier, credit_limit, country, change_id AS version_change_id
FROM m WHERE rn = 1 AND op <> 'D'
"""


def interval_join_profile_change(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction paired with its account's changes made up to ten minutes before it."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "amount"]).withColumnRenamed("account_id", "t_acc")
    ch = account_changes(spark, root, ["change_id", "account_id", "op", "changed_at"])
    t = t.withColumnRenamed("t_acc", "account_id")
    j = interval_join(ch, t, ["account_id"], "changed_at", "ts", 0, 10 * MICROS_PER_MINUTE)
    return j.select("txn_id", "change_id", ch["account_id"].alias("account_id"), "op", "changed_at", "ts", "amount")


INTERVAL_JOIN_PROFILE_CHANGE_SQL = """
SELECT t.txn_id, c.change_id, t.account_id, c.op, c.changed_at, t.ts, t.amount
FROM (SELECT DISTINCT txn_id, account_id, ts, amount FROM card_txns) t
JOIN (SELECT DISTINCT change_id, account_id, op, changed_at FROM account_changes) c
  ON t.account_id = c.account_id AND t.ts >= c.changed_at AND t.ts <= c.changed_at + INTERVAL 10 MINUTE
"""


def window_join_txn_changes(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and changes of the same account in the same one-hour tumbling window."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts"]).withColumn(
        "window_start", bucket_start("ts", MICROS_PER_HOUR))
    ch = account_changes(spark, root, ["change_id", "account_id", "changed_at"]).withColumn(
        "window_start", bucket_start("changed_at", MICROS_PER_HOUR))
    return t.join(ch, ["account_id", "window_start"]).select("window_start", "account_id", "txn_id", "change_id")


WINDOW_JOIN_TXN_CHANGES_SQL = """
SELECT date_trunc('hour', t.ts) AS window_start, t.account_id, t.txn_id, c.change_id
FROM (SELECT DISTINCT txn_id, account_id, ts FROM card_txns) t
JOIN (SELECT DISTINCT change_id, account_id, changed_at FROM account_changes) c
  ON t.account_id = c.account_id AND date_trunc('hour', t.ts) = date_trunc('hour', c.changed_at)
"""


# --------------------------------------------------------------------------- currency conversion

def fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fx_rates", ["currency", "rate_ts", "usd_per_unit"]).dropDuplicates(
        ["currency", "rate_ts"])


def convert_to_usd(txns: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the rate in force at each transaction's ts (inner join on the trimmed,
    upper-cased code) and ``amount_usd``.

    Each rate is joined over the time that it holds. Spark ships a small rate table to every task, so that the
    payments are not shuffled. ``txns`` may be a stream.
    """
    t = txns.withColumn("code", F.upper(trimmed("currency")))
    w = Window.partitionBy("currency").orderBy("rate_ts")
    r = rates.select(F.col("currency").alias("r_code"), "rate_ts", "usd_per_unit", F.lead("rate_ts").over(w).alias("r_until"))
    cond = ((t["code"] == r["r_code"]) & (r["rate_ts"] <= t["ts"])
            & (r["r_until"].isNull() | (t["ts"] < r["r_until"])))
    j = t.join(r, cond).drop("r_code", "r_until")
    return j.withColumn("amount_usd", F.col("amount") * F.col("usd_per_unit"))


def txn_fx_asof(spark: SparkSession, root: str) -> DataFrame:
    """Transactions converted to US dollars with the rate valid at their event time."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "currency", "amount"])
    j = convert_to_usd(t, fx_rates(spark, root))
    return j.select("txn_id", "account_id", "ts", F.col("code").alias("currency"), "amount", "rate_ts",
                    "usd_per_unit", "amount_usd")


FX_SQL = """
fx AS (SELECT * FROM (
  SELECT t.txn_id, t.account_id, t.ts, upper(trim(t.currency)) AS currency, t.amount, r.rate_ts, r.usd_per_unit,
         t.amount * r.usd_per_unit AS amount_usd,
         row_number() OVER (PARTITION BY t.txn_id ORDER BY r.rate_ts DESC) AS rn
  FROM (SELECT DISTINCT * FROM card_txns) t
  JOIN (SELECT DISTINCT * FROM fx_rates) r ON r.currency = upper(trim(t.currency)) AND r.rate_ts <= t.ts)
  WHERE rn = 1)
"""

TXN_FX_ASOF_SQL = "WITH " + FX_SQL + """
SELECT txn_id, account_id, ts, currency, amount, rate_ts, usd_per_unit, amount_usd FROM fx
"""


def credit_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Account days whose US-dollar spend exceeds the credit limit in force at the day's end."""
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "currency", "amount"])
    usd = convert_to_usd(t, fx_rates(spark, root))
    days = usd.groupBy("account_id", F.to_date("ts").alias("day")).agg(F.sum("amount_usd").alias("spend_usd"))
    days = days.withColumn("_midnight", F.to_timestamp_ntz(F.date_add("day", 1).cast("string")))
    ch = account_changes(spark, root, ["change_id", "account_id", "op", "changed_at", "credit_limit"])
    j = asof_join(days, ch, ["account_id"], "_midnight", "changed_at", ["change_id", "op", "credit_limit"],
                  right_tiebreak=["change_id"], strict=True, prefix="v_")
    j = j.where(F.col("v_change_id").isNotNull() & (F.col("v_op") != "D") & F.col("v_credit_limit").isNotNull()
                & (F.col("spend_usd") > F.col("v_credit_limit")))
    return j.select("account_id", "day", "spend_usd", F.col("v_credit_limit").alias("credit_limit"))


CREDIT_LIMIT_BREACHES_SQL = "WITH " + FX_SQL + """,
d AS (SELECT account_id, CAST(ts AS DATE) AS day, SUM(amount_usd) AS spend_usd FROM fx GROUP BY 1, 2),
c AS (SELECT DISTINCT change_id, account_id, op, changed_at, credit_limit FROM account_changes),
m AS (SELECT d.*, c.op, c.credit_limit,
             row_number() OVER (PARTITION BY d.account_id, d.day ORDER BY c.changed_at DESC, c.change_id DESC) AS rn
      FROM d JOIN c ON c.account_id = d.account_id AND c.changed_at < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP))
SELECT account_id, day, spend_usd, credit_limit FROM m
WHERE rn = 1 AND op <> 'D' AND credit_limit IS NOT NULL AND spend_usd > credit_limit
"""


def running_balance_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Per-account totals: seeded in batch from history before 2026-03-05, continued
    with the rest. The seed and the continuation partition the transactions by
    ts, so every transaction is counted exactly once."""
    from tidewater.functions.money import cents, from_cents
    t = transactions(spark, root, ["txn_id", "account_id", "ts", "amount"])
    cut = F.lit("2026-03-05 00:00:00").cast("timestamp_ntz")
    seed = t.where(F.col("ts") < cut).groupBy("account_id").agg(
        F.sum(cents("amount")).alias("_c"), F.count(F.lit(1)).alias("_n"))
    rest = t.where(F.col("ts") >= cut).groupBy("account_id").agg(
        F.sum(cents("amount")).alias("_c"), F.count(F.lit(1)).alias("_n"))
    both = seed.unionByName(rest).groupBy("account_id").agg(F.sum("_c").alias("_c"), F.sum("_n").alias("n_txns"))
    return both.select("account_id", from_cents("_c").alias("total_amount"), "n_txns")


RUNNING_BALANCE_SQL = """
SELECT account_id, SUM(CAST(ROUND(amount * 100) AS BIGINT)) / 100.0 AS total_amount, COUNT(*) AS n_txns
FROM (SELECT DISTINCT txn_id, account_id, amount FROM card_txns) GROUP BY 1
"""


# --------------------------------------------------------------------------- database sinks and services

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def upsert_accounts_jdbc(spark: SparkSession, root: str, url: str, properties: dict | None = None) -> None:
    """Upsert the current accounts into table ACCOUNTS keyed by account_id and delete
    accounts whose last change is a delete. Idempotent: a re-run leaves the same table."""
    from tidewater.sources.jdbc import jdbc_upsert
    last = last_changes(account_changes(spark, root, ["change_id", "account_id", "op", "changed_at"] + PROFILE))
    live = last.where(F.col("op") != "D").select("account_id", "tier", "credit_limit", "country")
    gone = last.where(F.col("op") == "D").select("account_id")
    jdbc_upsert(live, url, "ACCOUNTS", "account_id", deletes=gone, properties=properties)


def account_jdbc_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the current account table into an embedded relational database (run
    twice to show the load is idempotent) and read the table back in parallel.

    The embedded database lives in this process only; against a database
    server pass its JDBC URL to :func:`upsert_accounts_jdbc`.
    """
    from tidewater.session import local_scratch_path
    from tidewater.sources.jdbc import jdbc_read
    url = f"jdbc:derby:{local_scratch_path(spark, 'accounts-db')};create=true"
    props = {"driver": DERBY_DRIVER}
    upsert_accounts_jdbc(spark, root, url, props)
    upsert_accounts_jdbc(spark, root, url, props)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    back = jdbc_read(spark, url, "ACCOUNTS", "account_id", n, props)
    return back.select(F.col("account_id").cast("long"), "tier", "credit_limit", "country")


ACCOUNT_JDBC_UPSERT_SQL = "WITH " + LAST_CHANGE_SQL + """
SELECT account_id, tier, credit_limit, country FROM last WHERE op <> 'D'
"""


def _load_service_db(rows: DataFrame, path: str) -> None:
    """Load ``(account_id, tier, country)`` into an SQLite file standing in for the account service."""
    import sqlite3
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE IF NOT EXISTS accounts (account_id INTEGER PRIMARY KEY, tier TEXT, country TEXT)")
    con.commit()
    con.close()

    def load(part):
        c = sqlite3.connect(path, timeout=120)
        c.executemany("INSERT OR REPLACE INTO accounts VALUES (?, ?, ?)",
                      [(r.account_id, r.tier, r.country) for r in part])
        c.commit()
        c.close()

    rows.foreachPartition(load)


def sqlite_account_client(path: str):
    """A client factory: every task gets ``fetch(account_id) -> {tier, country}`` with a
    connection per thread."""
    def factory():
        import sqlite3
        import threading
        local = threading.local()

        def fetch(account_id):
            if not hasattr(local, "con"):
                local.con = sqlite3.connect(f"file:{path}?mode=ro", uri=True, check_same_thread=False)
            row = local.con.execute("SELECT tier, country FROM accounts WHERE account_id = ?",
                                    (int(account_id),)).fetchone()
            return None if row is None else {"tier": row[0], "country": row[1]}
        return fetch
    return factory


def async_account_enrichment(spark: SparkSession, root: str, concurrency: int = 8,
                             timeout_s: float = 5.0) -> DataFrame:
    """Transactions enriched with tier and country by asynchronous calls to an account
    service (bounded concurrency per task, per-call time-out, status per row).

    Here the service is an SQLite database loaded with the current accounts;
    any ``fetch(key)`` client can take its place.
    """
    from tidewater.operators.enrich import async_enrich
    from tidewater.session import local_scratch_path
    db = local_scratch_path(spark, "account-service") + ".sqlite"
    _load_service_db(account_snapshot(spark, root).select("account_id", "tier", "country"), db)
    t = transactions(spark, root, ["txn_id", "account_id", "amount"])
    return async_enrich(t, "account_id", sqlite_account_client(db), {"tier": "string", "country": "string"},
                        concurrency=concurrency, timeout_s=timeout_s)


ASYNC_ACCOUNT_ENRICHMENT_SQL = "WITH " + LAST_CHANGE_SQL + """
SELECT t.txn_id, t.account_id, t.amount, l.tier, l.country,
       CASE WHEN l.account_id IS NULL THEN 'not_found' ELSE 'ok' END AS lookup_status
FROM (SELECT DISTINCT txn_id, account_id, amount FROM card_txns) t
LEFT JOIN (SELECT * FROM last WHERE op <> 'D') l ON t.account_id = l.account_id
"""


def account_changes_between(changes: DataFrame, old: str, new: str) -> DataFrame:
    """Accounts that were added, removed or changed between two instants, with the names of the changed columns.

    One aggregation gives both tables: the last change of each account before either instant.
    """
    row = F.struct("op", *PROFILE)
    last = changes.where(F.col("changed_at") < F.lit(new).cast("timestamp_ntz")).groupBy("account_id").agg(
        F.max_by(row, F.when(F.col("changed_at") < F.lit(old).cast("timestamp_ntz"), change_order())).alias("a"), F.max_by(row, change_order()).alias("b"))
    was, is_now = (F.coalesce(F.col(side)["op"] != "D", F.lit(False)) for side in ("a", "b"))
    names = F.filter(F.array(*[F.when(~F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(c)) for c in PROFILE]), lambda c: c.isNotNull())
    diff = F.when(was & is_now, F.when(F.size(names) > 0, "changed")).when(was, "removed").when(is_now, "added")
    return last.select("account_id", diff.alias("diff"), F.when(was & is_now, names).alias("changed_columns")).where(F.col("diff").isNotNull())


def account_week_diff(spark: SparkSession, root: str) -> DataFrame:
    """What the week from 2026-03-02 altered in the account table."""
    return account_changes_between(account_changes(spark, root), "2026-03-02 00:00:00", "2026-03-09 00:00:00")


_TABLE_AT_SQL = """(SELECT * EXCLUDE n FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS n
   FROM account_changes WHERE changed_at < TIMESTAMP '{}') WHERE n = 1 AND op <> 'D')"""

ACCOUNT_WEEK_DIFF_SQL = f"""
SELECT * FROM (
  SELECT COALESCE(a.account_id, b.account_id) AS account_id,
         CASE WHEN a.account_id IS NULL THEN 'added' WHEN b.account_id IS NULL THEN 'removed' ELSE 'changed' END AS diff,
         CASE WHEN a.account_id = b.account_id THEN list_filter([
           {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in PROFILE)}], lambda x: x IS NOT NULL) END AS changed_columns
  FROM {_TABLE_AT_SQL.format("2026-03-02")} a FULL JOIN {_TABLE_AT_SQL.format("2026-03-09")} b USING (account_id))
WHERE diff <> 'changed' OR len(changed_columns) > 0
"""
