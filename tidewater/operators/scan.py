"""Ordered per-key scans that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task, so a key with a third of the data becomes a third of the job in a single
task. These scans instead cut every hot key into contiguous *chunks* of its
order (see :func:`with_chunks`), scan each chunk with a window partitioned by
``(key, chunk)``, and carry the state of earlier chunks into later ones through
a small per-chunk summary (one row per key and chunk). The result is exactly
that of a single ordered pass per key.

The order columns must order each key's rows totally (add a unique tiebreak),
so every scan is deterministic and recomputes identically after a lost task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir

CHUNK = "_chunk"

# Rows of one key per chunk; a key with more rows is cut into several chunks.
DEFAULT_ROWS_PER_CHUNK = 2_000_000
ROWS_PER_CHUNK_CONF = "tidewater.scan.rowsPerChunk"
# Chunks are planned smaller than the target, as the quantiles that part them are approximate.
OVERSPLIT = 2
# Most hot keys whose bucketing table is broadcast; beyond it the table is shuffle-joined.
MAX_BROADCAST_HOT_KEYS = 100_000


def _cols(names: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _position(df: DataFrame, col: str) -> Column:
    """A numeric stand-in for the first order column (microseconds for timestamps)."""
    kind = df.schema[col].dataType.typeName()
    if kind.startswith("timestamp") or kind == "date":
        from tidewater.functions.time import epoch_micros
        c = F.col(col).cast("timestamp_ntz") if kind != "timestamp_ntz" else F.col(col)
        return epoch_micros(c).cast("double")
    return F.col(col).cast("double")


def rows_per_chunk(df: DataFrame) -> int:
    try:
        value = df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, None)
    except Exception:
        value = None
    return int(value) if value else DEFAULT_ROWS_PER_CHUNK


class Chunked:
    """A DataFrame tagged with chunks, and the bucketing table of its hot keys.

    ``hot`` is None when no key needs more than one chunk; then every chunk is a
    whole key and a single windowed pass gives the final answer.
    """

    def __init__(self, df: DataFrame, keys: list[str], hot: DataFrame | None, n_chunks: int):
        self.df, self.keys, self.hot, self.n_chunks = df, keys, hot, n_chunks

    def only_hot(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` (which carries the key columns) whose key is hot."""
        if not self.keys:
            return df
        return df.join(F.broadcast(self.hot) if self.broadcastable else self.hot,
                       [df[k].eqNullSafe(self.hot[f"_cs_k{i}"]) for i, k in enumerate(self.keys)],
                       "left_semi")

    @property
    def broadcastable(self) -> bool:
        return self.n_chunks <= MAX_BROADCAST_CHUNKS


# Largest number of (hot key, chunk) rows broadcast to every task.
MAX_BROADCAST_CHUNKS = 1_000_000


def chunk(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk_rows: int | None = None,
          stats_from: DataFrame | None = None) -> Chunked:
    """Tag each row with a chunk number that is contiguous in ``order`` within its key.

    Keys with at most ``chunk_rows`` rows form one chunk. A larger key is cut at
    approximate quantiles of its first order column, so its chunks hold about as many
    rows each, however unevenly the values lie; only rows that are equal in that column can't be
    parted. The quantiles are stored before use: every use of a chunk number agrees, also on retries.
    One aggregate pass finds the hot keys, a second one their quantiles.
    ``stats_from`` (rows with the same keys and first order column, such as the
    input of an earlier scan in a chain) supplies the statistics instead of
    ``df``, so chained scans agree on chunks and do not recompute each other.
    """
    keys = list(keys)
    target = chunk_rows or rows_per_chunk(df)
    pos = _position(df, order[0])
    source = stats_from if stats_from is not None else df
    names = [f"_cs_k{i}" for i in range(len(keys))]
    placed = source.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], _position(source, order[0]).alias("_cs_at"))
    hot = placed.groupBy(*names).agg(F.count(F.lit(1)).alias("_cs_n")).where(F.col("_cs_n") > target)
    n_hot, most = hot.agg(F.count(F.lit(1)), F.max("_cs_n")).first()
    if not n_hot:
        return Chunked(df.withColumn(CHUNK, F.lit(0).cast("long")), keys, None, 1)
    pieces = -(-OVERSPLIT * most // target)
    cuts = F.percentile_approx("_cs_at", [i / pieces for i in range(1, pieces)], max(10_000, 10 * pieces)).alias("_cs_cuts")
    if not keys:
        values = placed.agg(cuts).first()[0] or []
        tagged = df.withColumn(CHUNK, _piece(F.lit(values).cast("array<double>"), pos, pieces))
        return Chunked(tagged, keys, hot, pieces)
    small = n_hot <= MAX_BROADCAST_HOT_KEYS
    side = lambda t: F.broadcast(t) if small else t
    mine = hot.withColumnsRenamed({n: f"{n}_" for n in names})
    hot_rows = placed.join(side(mine), [placed[n].eqNullSafe(mine[f"{n}_"]) for n in names], "left_semi")
    checkpoint_dir(df.sparkSession)
    table = hot_rows.groupBy(*names).agg(cuts).checkpoint(eager=True)
    joined = df.join(side(table), [df[k].eqNullSafe(table[n]) for k, n in zip(keys, names)], "left")
    return Chunked(joined.withColumn(CHUNK, _piece(F.col("_cs_cuts"), pos, pieces)).drop(*names, "_cs_cuts"), keys, table, n_hot * pieces)


def _piece(cuts: Column, pos: Column, pieces: int) -> Column:
    """How many of the ascending cuts are at or below pos, by binary search; 0 where either is null."""
    steps = F.array(*[F.lit(1 << i) for i in range(pieces.bit_length() - 1, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda i, step: F.when(F.get(cuts, i + step - 1) <= pos, i + step).otherwise(i)).cast("long")


def with_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                chunk_rows: int | None = None) -> DataFrame:
    """The chunk-tagged DataFrame of :func:`chunk`."""
    return chunk(df, keys, order, chunk_rows).df


def _carry_join(local: DataFrame, carry: DataFrame, keys: list[str], info: Chunked) -> DataFrame:
    """Attach the carry of earlier chunks; only hot keys' later chunks have one."""
    side = F.broadcast(carry) if info.broadcastable else carry
    return join_chunks(local, side, keys, "left")


def join_chunks(rows: DataFrame, per_chunk: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows to a table with one row per key and chunk; a null key is a key like any other."""
    on = [*keys, CHUNK]
    side = per_chunk.withColumnsRenamed({k: f"_on_{k}" for k in on})
    return rows.join(side, [F.col(k).eqNullSafe(F.col(f"_on_{k}")) for k in on], how).drop(*[f"_on_{k}" for k in on])


def _local_window(keys, order):
    return Window.partitionBy(*keys, CHUNK).orderBy(*_cols(order))


def _carry_window(keys):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return w.orderBy(CHUNK)


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      outputs: dict[str, tuple[str, Column]],
                      chunk_rows: int | None = None, inclusive: bool = True,
                      stats_from: DataFrame | None = None) -> DataFrame:
    """Add running aggregates per key in ``order``.

    With ``inclusive=False`` a row's value covers only the rows strictly before it.

    ``outputs`` maps an output name to ``(kind, expression)`` with kind ``sum``,
    ``max`` or ``min``. Sums treat null as absent; a running sum over no
    non-null value is null, as in SQL.
    """
    keys = list(keys)
    info = chunk(df, keys, order, chunk_rows, stats_from)
    w = _local_window(keys, order).rowsBetween(Window.unboundedPreceding,
                                               Window.currentRow if inclusive else -1)
    kinds = {"sum": F.sum, "max": F.max, "min": F.min}
    local = info.df
    for name, (kind, expr) in outputs.items():
        local = local.withColumn(f"_v_{name}", expr).withColumn(f"_l_{name}", kinds[kind](f"_v_{name}").over(w))
    if info.hot is None:
        return local.select(*df.columns, *[F.col(f"_l_{name}").alias(name) for name in outputs])
    values = info.only_hot(info.df)
    for name, (kind, expr) in outputs.items():
        values = values.withColumn(f"_v_{name}", expr)
    summary = values.groupBy(*keys, CHUNK).agg(
        *[kinds[kind](f"_v_{name}").alias(f"_t_{name}") for name, (kind, _) in outputs.items()])
    cw = _carry_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, CHUNK, *[
        kinds[kind](f"_t_{name}").over(cw).alias(f"_c_{name}") for name, (kind, _) in outputs.items()])
    joined = _carry_join(local, carry, keys, info)
    for name, (kind, _) in outputs.items():
        loc, car = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "sum":
            value = F.when(loc.isNull(), car).when(car.isNull(), loc).otherwise(loc + car)
        elif kind == "max":
            value = F.greatest(loc, car)
        else:
            value = F.least(loc, car)
        joined = joined.withColumn(name, value)
    drop = [CHUNK] + [f"_{p}_{n}" for n in outputs for p in ("v", "l", "c")]
    return joined.drop(*drop)


def fill(df: DataFrame, keys: Sequence[str], order: Sequence[str],
         columns: dict[str, Column], direction: str = "forward",
         chunk_rows: int | None = None, stats_from: DataFrame | None = None) -> DataFrame:
    """Add, per output name, the nearest non-null value of its expression.

    ``forward`` takes the last non-null value at or before each row, ``backward``
    the first non-null value at or after it (both within the key, in ``order``).
    This is the core of as-of joins: union both sides and fill from the other.
    """
    keys = list(keys)
    if direction not in ("forward", "backward"):
        raise ValueError("direction is 'forward' or 'backward'")
    fwd = direction == "forward"
    info = chunk(df, keys, order, chunk_rows, stats_from)
    chunked = info.df
    # Backward, the rows go in reverse: a frame that reaches to the end is read anew for every row.
    turned = (lambda c: c) if fwd else (lambda c: c.desc())
    w = Window.partitionBy(*keys, CHUNK).orderBy(*[turned(c) for c in _cols(order)]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordering = F.struct(*_cols(order))
    local = chunked
    for name, expr in columns.items():
        local = local.withColumn(f"_v_{name}", expr).withColumn(
            f"_l_{name}", F.last(f"_v_{name}", ignorenulls=True).over(w))
    if info.hot is None:
        return local.select(*df.columns, *[F.col(f"_l_{name}").alias(name) for name in columns])
    values = info.only_hot(chunked)
    for name, expr in columns.items():
        values = values.withColumn(f"_v_{name}", expr)
    pick_edge = F.max_by if fwd else F.min_by
    summary = values.groupBy(*keys, CHUNK).agg(*[
        pick_edge(f"_v_{name}", F.when(F.col(f"_v_{name}").isNotNull(), ordering)).alias(f"_t_{name}")
        for name in columns])
    cw = Window.partitionBy(*(keys or [F.lit(0)])).orderBy(turned(F.col(CHUNK))).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, CHUNK, *[
        F.last(f"_t_{name}", ignorenulls=True).over(cw).alias(f"_c_{name}") for name in columns])
    joined = _carry_join(local, carry, keys, info)
    for name in columns:
        joined = joined.withColumn(name, F.coalesce(F.col(f"_l_{name}"), F.col(f"_c_{name}")))
    drop = [CHUNK] + [f"_{p}_{n}" for n in columns for p in ("v", "l", "c")]
    return joined.drop(*drop)


def fill_forward(df, keys, order, columns, chunk_rows=None) -> DataFrame:
    """Last non-null value at or before each row; see :func:`fill`."""
    return fill(df, keys, order, columns, "forward", chunk_rows)


def neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              columns: Sequence[str], direction: str = "previous", prefix: str | None = None,
              chunk_rows: int | None = None, stats_from: DataFrame | None = None) -> DataFrame:
    """Add the values of ``columns`` from the previous (or next) row of the same key.

    Output columns are ``prefix + column`` (default ``prev_`` or ``next_``); they
    are null on a key's first (or last) row.
    """
    keys = list(keys)
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    info = chunk(df, keys, order, chunk_rows, stats_from)
    w = _local_window(keys, order)
    row = F.struct(*[F.col(c).alias(c) for c in columns])
    shifted = F.lag(row, 1).over(w) if direction == "previous" else F.lead(row, 1).over(w)
    local = info.df.withColumn("_nb_local", shifted)
    if info.hot is None:
        out = local
        for c in columns:
            out = out.withColumn(prefix + c, F.col("_nb_local").getField(c))
        return out.drop(CHUNK, "_nb_local")
    ordering = F.struct(*_cols(order))
    pick = F.max_by if direction == "previous" else F.min_by
    summary = info.only_hot(info.df).groupBy(*keys, CHUNK).agg(pick(row, ordering).alias("_nb_edge"))
    cw = _carry_window(keys)
    carry_expr = F.lag("_nb_edge", 1).over(cw) if direction == "previous" else F.lead("_nb_edge", 1).over(cw)
    carry = summary.select(*keys, CHUNK, carry_expr.alias("_nb_carry"))
    joined = _carry_join(local, carry, keys, info).withColumn("_nb", F.coalesce("_nb_local", "_nb_carry"))
    for c in columns:
        joined = joined.withColumn(prefix + c, F.col("_nb").getField(c))
    return joined.drop(CHUNK, "_nb_local", "_nb_carry", "_nb")


def dense_sequence(df: DataFrame, order: Sequence[str], name: str = "seq",
                   chunk_rows: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without moving all rows to one task."""
    out = running_aggregate(df, [], order, {name: ("sum", F.lit(1).cast("long"))}, chunk_rows)
    return out.withColumn(name, F.col(name) - 1)
