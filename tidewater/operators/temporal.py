"""Time-aware joins: as-of (temporal table) joins, interval joins and window joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_micros
from tidewater.operators.scan import fill

_SIDE = "_asof_side"


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
              right_time: str, right_columns: Sequence[str], left_tiebreak: Sequence[str] = (),
              right_tiebreak: Sequence[str] = (), strict: bool = False,
              prefix: str = "") -> DataFrame:
    """Attach to each left row the right row of the same key in force at its time.

    The version in force is the right row with the largest ``(right_time,
    right_tiebreak)`` such that ``right_time <= left_time`` (``<`` when
    ``strict``). Left rows without one get nulls (a left join); filter on a
    right column for inner semantics. Both sides are unioned and scanned in
    time order per key with :func:`fill`, so there is no pairwise blow-up and a
    key holding most rows is still split across tasks.
    """
    keys = list(keys)
    left_cols = left.columns
    payload = F.struct(*[F.col(c).alias(c) for c in right_columns])
    lrow = F.struct(*[F.col(c).alias(c) for c in left_cols])
    payload_type = right.select(payload.alias("x")).schema["x"].dataType
    lrow_type = left.select(lrow.alias("x")).schema["x"].dataType
    n_tb = max(len(left_tiebreak), len(right_tiebreak))

    def tiebreaks(names):
        return [(F.col(names[i]) if i < len(names) else F.lit(None).cast("long")).alias(f"_asof_k{i}")
                for i in range(n_tb)]

    # At equal times a right row sorts before the left row unless the match is strict.
    right_rank, left_rank = (1, 0) if strict else (0, 1)
    right_side = right.select(*keys, F.col(right_time).alias("_asof_t"), F.lit(right_rank).alias(_SIDE),
                              *tiebreaks(list(right_tiebreak)), payload.alias("_asof_payload"),
                              F.lit(None).cast(lrow_type).alias("_asof_left"))
    left_side = left.select(*keys, F.col(left_time).alias("_asof_t"), F.lit(left_rank).alias(_SIDE),
                            *tiebreaks(list(left_tiebreak)),
                            F.lit(None).cast(payload_type).alias("_asof_payload"), lrow.alias("_asof_left"))
    both = right_side.unionByName(left_side)
    order = ["_asof_t", _SIDE] + [f"_asof_k{i}" for i in range(n_tb)]
    filled = fill(both, keys, order, {"_asof_found": F.col("_asof_payload")}, "forward")
    out = filled.where(F.col("_asof_left").isNotNull())
    return out.select(*[F.col("_asof_left").getField(c).alias(c) for c in left_cols],
                      *[F.col("_asof_found").getField(c).alias(prefix + c) for c in right_columns])


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                  right_time: str, lower_micros: int, upper_micros: int,
                  bucket_micros: int | None = None) -> DataFrame:
    """Pairs of the same key with ``left_time + lower <= right_time <= left_time + upper``.

    Both sides get an equi-join bucket of event time, the right side is
    replicated into every bucket its range can reach, so each key's join is
    cut into time slices instead of comparing all of a key's rows pairwise.
    """
    keys = list(keys)
    width = upper_micros - lower_micros
    bucket = bucket_micros or max(width, 1)
    lt = epoch_micros(left_time)
    rt = epoch_micros(right_time)
    l_b = left.withColumn("_ij_b", F.floor(lt / bucket))
    # right row at time t matches left rows with t - upper <= l <= t - lower
    r_b = right.withColumn("_ij_b", F.explode(F.sequence(F.floor((rt - upper_micros) / bucket),
                                                         F.floor((rt - lower_micros) / bucket))))
    cond = [l_b[k] == r_b[k] for k in keys] + [l_b["_ij_b"] == r_b["_ij_b"]]
    lcol = epoch_micros(l_b[left_time])
    rcol = epoch_micros(r_b[right_time])
    cond += [rcol >= lcol + lower_micros, rcol <= lcol + upper_micros]
    joined = l_b.join(r_b, cond, "inner")
    return joined.drop(l_b["_ij_b"]).drop(r_b["_ij_b"])
