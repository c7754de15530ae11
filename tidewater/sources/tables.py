"""Loading the Parquet tables of a data folder.

Every reader takes the folder as an argument; column lists keep the scan's
``ReadSchema`` down to what a job touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``; select ``columns`` so Parquet prunes the rest."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def transactions(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """card_txns with re-delivered copies removed (one row per txn_id).

    A copy repeats the whole row, so distinct rows are distinct transactions, and
    filters on any column still reach the Parquet scan.
    """
    cols = columns or ["txn_id", "account_id", "ts", "amount", "currency", "merchant", "channel", "ingest_ts"]
    if "txn_id" not in cols:
        cols = ["txn_id"] + cols
    return read_table(spark, root, "card_txns", cols).distinct()


def account_changes(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """account_changes with whole-row copies removed (one row per change_id)."""
    cols = columns or ["change_id", "account_id", "op", "changed_at", "owner_name", "email",
                       "tier", "credit_limit", "country"]
    if "change_id" not in cols:
        cols = ["change_id"] + cols
    return read_table(spark, root, "account_changes", cols).distinct()
