"""Exact nearest vectors by inner product, adding up scores one component at a time.

The candidates are dealt into blocks. A block is kept as an inverted index: for each component, the
rows where it isn't zero and their weights. A query visits only the components where it isn't zero
itself and adds weight times weight onto one array with a score for every row of the block. The best of that array, for each query and block,
are then merged. No candidate is skipped, so the result is exact.

Each task holds one block; the queries stream past it. Shuffled are every candidate once and every
query once a block. Blocks grow with the table up to ``MOST_BLOCK_ROWS``, so that a small table still
makes many tasks and a large one copies its queries less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

LEAST_BLOCK_ROWS, MOST_BLOCK_ROWS, WANTED_BLOCKS = 1 << 12, 1 << 18, 1 << 10
SLICE_ROWS = 1 << 13           # rows whose scores are held at once; they fit into a core's cache
_DENSE_SHARE = 0.25            # a component set in more rows than this is kept as one weight a row
_LARGEST_WEIGHT = 1 << 24      # weights stop here, so that no score leaves 64 bits


def _weights(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The floor(scale * x) of all vectors in one array, where each vector starts, and which vectors take part."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten()
    numbers = values.fill_null(np.nan).to_numpy(zero_copy_only=False)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    broken = np.concatenate(([0], np.cumsum(~np.isfinite(numbers))))
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (broken[starts[1:]] == broken[starts[:-1]])
    with np.errstate(over="ignore"):
        scaled = np.floor(np.nan_to_num(numbers) * scale)
    return np.clip(scaled, -_LARGEST_WEIGHT, _LARGEST_WEIGHT).astype(np.int64), starts, usable


class _Slice:
    """The inverted index of some rows, which are in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: list[np.ndarray]):
        self.ids = ids
        lengths = [len(v) for v in vectors]
        row = np.repeat(np.arange(len(ids)), lengths)
        component = np.concatenate([np.arange(n) for n in lengths]) if lengths else np.zeros(0, dtype=np.int64)
        weight = np.concatenate(vectors) if vectors else np.zeros(0, dtype=np.int64)
        self.largest = int(np.abs(weight).max(initial=0))
        used = np.flatnonzero(weight)
        used = used[np.argsort(component[used], kind="stable")]
        bounds = np.searchsorted(component[used], np.arange(max(lengths, default=0) + 1))
        self.postings = []
        for begin, end in zip(bounds[:-1], bounds[1:]):
            rows, weights = row[used[begin:end]], weight[used[begin:end]]
            if len(rows) > _DENSE_SHARE * len(ids):
                full = np.zeros(len(ids), dtype=np.int64)
                full[rows] = weights
                rows, weights = None, full
            self.postings.append((rows, weights, weights.astype(np.int32)))

    def scores(self, query: np.ndarray) -> np.ndarray:
        terms = np.flatnonzero(query[:len(self.postings)])
        small = self.largest * int(np.abs(query).max(initial=0)) * max(len(terms), 1) < 2**31
        kind = np.int32 if small else np.int64
        total, product = np.zeros(len(self.ids), dtype=kind), np.empty(len(self.ids), dtype=kind)
        for term in terms.tolist():
            rows, wide, narrow = self.postings[term]
            weights = narrow if small else wide
            if rows is None:
                np.multiply(weights, kind(query[term]), out=product)
                total += product
            else:
                total[rows] += weights * kind(query[term])
        return total


def _best(scores: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """The rows of the k highest scores without the rows ``own``; of equal scores the first rows."""
    if len(own):
        scores = scores.astype(np.int64)
        scores[own] = np.iinfo(np.int64).min
    k = min(k, len(scores) - len(own))
    if k <= 0:
        return np.zeros(0, dtype=np.int64)
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above, np.flatnonzero(scores == least)[:k - len(above)]))


def _search(batches: Iterator[pa.RecordBatch], k: int, scale: int, slice_rows: int) -> Iterator[pa.RecordBatch]:
    """Rows come by block, candidates before queries; gives the best k of a block for each of its queries."""
    block, ids, vectors, slices = None, [], [], []

    def close_slice():
        if ids:
            slices.append(_Slice(np.array(ids, dtype=np.int64), list(vectors)))
            ids.clear()
            vectors.clear()

    for batch in batches:
        weights, starts, usable = _weights(batch.column("vector"), scale)
        found = []
        for i, (place, asks, vec_id) in enumerate(zip(batch.column("block").to_pylist(), batch.column("asks").to_pylist(),
                                                      batch.column("id").to_pylist())):
            if place != block:
                ids.clear()
                vectors.clear()
                slices.clear()
                block = place
            if not usable[i]:
                continue
            vector = weights[starts[i]:starts[i + 1]]
            if not asks:
                ids.append(vec_id)
                vectors.append(vector)
                if len(ids) == slice_rows:
                    close_slice()
                continue
            close_slice()
            for part in slices:
                scores = part.scores(vector)
                own = np.arange(*np.searchsorted(part.ids, [vec_id, vec_id + 1]))
                best = _best(scores, own, k)
                found.append((np.full(len(best), vec_id), part.ids[best], scores[best].astype(np.int64)))
        if found:
            yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), map(pa.array, map(np.concatenate, zip(*found))))))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The k vectors with the highest inner product for every query, as query_id, rank (from 1), vec_id and score.

    vectors has vec_id and embedding, an array of numbers; other columns are ignored. Each
    component x counts as the whole number floor(scale * x), at most 2**24 either way. Queries are the rows
    where ``is_query`` holds; candidates are all rows with another vec_id. Equal scores are
    ranked by vec_id, and a query has fewer than k rows only if there are fewer candidates.
    Vectors that are null or hold a null, NaN or infinite component take no part, nor do rows
    without a vec_id. A missing component counts as zero, so an empty vector scores 0 with
    every other. Repeated rows count one by one.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    n = rows.count()
    blocks = max(1, -(-n // MOST_BLOCK_ROWS), min(-(-n // LEAST_BLOCK_ROWS), WANTED_BLOCKS))
    candidates = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "vector")
    queries = rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "asks", "id", "vector")
    dealt = candidates.unionByName(queries).repartitionById(blocks, "block").sortWithinPartitions("block", "asks", "id")
    best = dealt.mapInArrow(partial(_search, k=k, scale=scale, slice_rows=slice_rows), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by vec_id."""
    return nearest_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 20 == 0)
