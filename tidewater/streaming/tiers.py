"""Spend per current account tier: payments joined with account changes, both still arriving.

Each account keeps its spend and its latest change in the state. Whenever either side changes, the account withdraws what it last
contributed to its tier and puts in the new figures, so the changelog adds up to the same table in whatever order the two arrive.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from tidewater.functions.time import epoch_micros
from tidewater.plans.accounts import convert_to_usd
from tidewater.streaming.sinks import run_available
from tidewater.streaming.sources import use_rocksdb

UNITS = 100_000_000  # dollars are added as whole hundred-millionths, so that withdrawn amounts leave no remainder
_COLUMNS = ["tier", "n_accounts", "n_txns", "units"]


class _TierSpend(StatefulProcessor):
    """Per account: number and sum of payments; time, id, liveness and tier of the latest change."""

    def init(self, handle) -> None:
        self.spend = handle.getValueState("spend", "n long, units long")
        self.latest = handle.getValueState("latest", "changed_at long, change_id long, live boolean, tier string")

    def _share(self, spend, latest):
        return [(latest[3], 1, *spend)] if spend[0] and latest is not None and latest[2] else []

    def handleInputRows(self, key, rows, timerValues):
        spend = tuple(self.spend.get()) if self.spend.exists() else (0, 0)
        latest = tuple(self.latest.get()) if self.latest.exists() else None
        before = self._share(spend, latest)
        for frame in rows:
            paid = frame["units"].notna()
            spend = (spend[0] + int(paid.sum()), spend[1] + sum(int(u) for u in frame["units"][paid]))
            changes = frame[~paid]
            if len(changes):
                last = changes.sort_values(["changed_at", "change_id"]).iloc[-1]
                change = (int(last["changed_at"]), int(last["change_id"]), bool(last["live"]), last["tier"] if pd.notna(last["tier"]) else None)
                latest = change if latest is None or change[:2] > latest[:2] else latest
        self.spend.update(spend)
        if latest is not None:
            self.latest.update(latest)
        after = self._share(spend, latest)
        if after != before:
            yield pd.DataFrame([(tier, *(-x for x in figures)) for tier, *figures in before] + after, columns=_COLUMNS)

    def close(self) -> None:
        pass


def tier_spend_stream(txns: DataFrame, changes: DataFrame, rates: DataFrame, changelog_path: str, checkpoint: str):
    """Append to the changelog what payments and account changes alter in the spend per tier.

    Re-delivered payments count once. A change older than the account's latest one alters nothing.
    """
    use_rocksdb(txns.sparkSession)
    paid = convert_to_usd(txns.select("txn_id", "account_id", "ts", "currency", "amount").dropDuplicates(["txn_id"]), rates)
    paid = paid.select("account_id", F.round(F.col("amount_usd") * UNITS).cast("decimal(18,0)").alias("units"))
    changed = changes.select("account_id", epoch_micros("changed_at").alias("changed_at"), "change_id", (F.col("op") != "D").alias("live"), "tier")
    both = paid.unionByName(changed, allowMissingColumns=True)
    log = both.groupBy("account_id").transformWithStateInPandas(
        _TierSpend(), "tier string, n_accounts long, n_txns long, units long", "Append", "None")
    return run_available(log.writeStream.format("parquet").option("path", changelog_path).option("checkpointLocation", checkpoint))


def read_tier_spend(spark: SparkSession, changelog_path: str) -> DataFrame:
    """The table that the changelog adds up to; tiers without payments are left out."""
    log = spark.read.schema("tier string, n_accounts long, n_txns long, units long").parquet(changelog_path)
    sums = log.groupBy("tier").agg(*[F.sum(c).alias(c) for c in ("n_accounts", "n_txns")], F.sum(F.col("units").cast("decimal(38,0)")).alias("units"))
    return sums.where(F.col("n_txns") > 0).select("tier", "n_accounts", "n_txns", (F.col("units").cast("double") / UNITS).alias("total_usd"))
