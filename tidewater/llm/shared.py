"""Small helpers that several of the corpus operators use."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir
from tidewater.sources.tables import read_table

BITMAP_BITS = 1 << 27
WHITE_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The documents table of a data folder, with the named columns only."""
    return read_table(spark, root, "documents", list(columns) or None)


def stored(df: DataFrame) -> DataFrame:
    """Write df to the shared checkpoint folder and read it from there afterwards.

    Used where a result is read more than once or where lineage must end; the
    files survive the loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, _UPPER, _LOWER)


def bound(value: Column, use) -> Column:
    """use(value), with value computed once per row even where use repeats it in a lambda."""
    return F.transform(F.array(value), use)[0]


def bitmap_bits(n_keys: int) -> int:
    """A size for the bitmap of so many keys: eight bits or more for each, up to ``BITMAP_BITS``."""
    return min(BITMAP_BITS, 1 << max(15, (8 * n_keys).bit_length()))


def key_bitmap(keys: DataFrame, column: str, bits: int = BITMAP_BITS) -> np.ndarray:
    """The hashed keys of a column as a bitmap of ``bits`` bits, a power of two.

    Tasks use it to leave rows out early; a key that shares its bit with another passes too,
    so an exact join has to follow.
    """
    bit = F.col(column).bitwiseAND(bits - 1)
    pieces = (keys.select(F.floor(bit / 32768).alias("piece"), (bit % 32768).alias("bit"))
              .groupBy("piece").agg(F.expr("bitmap_construct_agg(bit)").alias("bits")))
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for row in pieces.toLocalIterator():
        at = row["piece"] * 4096
        bitmap[at:at + 4096] = np.frombuffer(row["bits"], dtype=np.uint8)[:len(bitmap) - at]
    return bitmap


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit keys may be among those of the bitmap."""
    bit = keys & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def leave_out(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose value in the column of ``keys`` is not among its values; null is among none.

    Only rows that a bitmap of the keys cannot clear are shuffled for the exact join, so
    that long texts stay where they are. Both inputs are read more than once.
    """
    column, = keys.columns
    bitmap = key_bitmap(keys.select(F.xxhash64(column).alias("key")), "key", bitmap_bits(keys.count()))
    bitmap = rows.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def may_match(key: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(bitmap.value, key.to_numpy().view(np.uint64)))

    matches = may_match(F.xxhash64(column))
    return rows.where(~matches).unionByName(rows.where(matches).join(keys, column, "left_anti").select(*rows.columns))
