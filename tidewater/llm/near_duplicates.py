"""Near duplicates by DartMinHash signatures, banded joins and exact comparison.

A document is the set of its five-word runs (shingles), or the bag of them with
``weighted=True``. Every shingle owns a region whose size is its weight, and hashed
darts rain on all regions at the same rate. A document keeps the earliest dart that
hits it for each signature coordinate. Only darts up to a time limit are looked at,
which doubles where a coordinate is still empty, so a signature of k coordinates
costs about one hash for each shingle and k log k more, instead of k for each.
Two documents agree in a coordinate with a probability equal to their (weighted)
Jaccard similarity.

Documents with the same shingles count as one text. Texts that agree in a whole band of
coordinates share a bucket, and each is compared with the bucket's leader by its full set
of shingles. Only where a bucket still holds several groups after that are the texts
outside its largest group compared with all others, block by block, so that no link is
lost and a large group of near copies costs one comparison for each of its texts. With 24
bands of 4 coordinates, a pair of similarity 0.8 fails to meet in a bucket about 3 times
in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import bitmap_bits, documents, in_bitmap, key_bitmap, stored
from tidewater.llm.wordhash import RunHash, TextBlock, mix, text_blocks
from tidewater.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 4
BLOCK_TEXTS = 256

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(block: TextBlock, size: int, weighted: bool) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, ordered by both.

    A text with fewer words than a shingle is one shingle itself. In a bag, the second
    and later copies of a shingle are elements of their own.
    """
    block.find_words()
    runs = RunHash(block.word_hashes())
    n_words = np.diff(block.text_words)
    n = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    start = block.text_words[text] + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    value = runs(start, np.minimum(start + size, block.text_words[text + 1]))
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    first = np.ones(len(text), dtype=bool)
    first[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    if not weighted:
        return text[first], value[first]
    copy = np.arange(len(text)) - np.maximum.accumulate(np.where(first, np.arange(len(text)), 0))
    value = np.where(copy > 0, mix(value + copy.astype(np.uint64) * _GOLDEN), value)
    order = np.lexsort((value, text))
    return text[order], value[order]


def dart_signatures(text: np.ndarray, element: np.ndarray, n_texts: int, k: int) -> np.ndarray:
    """The earliest dart of each of k coordinates for every text; empty texts keep infinity.

    Darts hit an element of weight one as a Poisson process: the gaps between its hits are
    exponential, drawn from hashes of the element. The time of a hit also identifies the dart.
    """
    earliest = np.full((n_texts, k), np.inf)
    size = np.bincount(text, minlength=n_texts)
    open_texts = size > 0
    limit = np.where(open_texts, k * (np.log(k) + 2) / np.maximum(size, 1), 0.0)
    while open_texts.any():
        rows = np.flatnonzero(open_texts[text])
        of, seed, time = text[rows], element[rows], np.zeros(len(rows))
        while len(of):
            seed = mix(seed + _GOLDEN)
            time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            hit = time < limit[of]
            of, seed, time = of[hit], seed[hit], time[hit]
            np.minimum.at(earliest.reshape(-1), of * k + (mix(seed ^ _GOLDEN) % np.uint64(k)).astype(np.int64), time)
        open_texts &= np.isinf(earliest).any(axis=1)
        limit[open_texts] *= 2
    return earliest


def _set_digests(text: np.ndarray, element: np.ndarray, n_texts: int) -> np.ndarray:
    """A 128-bit digest of the set of elements of each text, as two unsigned numbers."""
    cut = np.searchsorted(text, np.arange(n_texts + 1))
    both = []
    for salt in (0x243F6A8885A308D3, 0x13198A2E03707344):
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(element ^ np.uint64(salt)), dtype=np.uint64)))
        both.append(mix(sums[cut[1:]] - sums[cut[:-1]] + (cut[1:] - cut[:-1]).astype(np.uint64)))
    return np.stack(both, axis=1)


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of an array as one binary value."""
    size = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(size), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _signature_rows(batches: Iterator[pa.RecordBatch], size: int, weighted: bool, bands: int, band_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            text, element = shingles(block, size, weighted)
            n = len(block.text_offsets) - 1
            count = np.bincount(text, minlength=n)
            darts = dart_signatures(text, element, n, bands * band_rows).view(np.uint64)
            start = np.arange(n * bands) * band_rows
            salt = np.tile(np.arange(bands, dtype=np.uint64), n)
            buckets = mix(RunHash(darts.reshape(-1))(start, start + band_rows) + salt)
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(block.first_row, n),
                "node": pa.array(_binary(_set_digests(text, element, n)).to_pylist(), pa.binary(), mask=count == 0),
                "size": pa.array(count),
                "buckets": pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), pa.array(buckets.view(np.int64)))})


def _set_rows(batches: Iterator[pa.RecordBatch], size: int, weighted: bool, wanted) -> Iterator[pa.RecordBatch]:
    """The shingles of the texts that share a bucket with another."""
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            text, element = shingles(block, size, weighted)
            n = len(block.text_offsets) - 1
            digests = _set_digests(text, element, n)
            cut = np.searchsorted(text, np.arange(n + 1))
            rows = np.flatnonzero(in_bitmap(wanted.value, digests[:, 0]) & (cut[1:] > cut[:-1]))
            yield pa.record_batch({
                "node": _binary(digests[rows]),
                "elements": pa.array([element[cut[i]:cut[i + 1]].tobytes() for i in rows], pa.binary())})


def _alike(common, a, b, similarity: float):
    return common >= similarity * (a + b - common) - 1e-9


def _leader_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            at = np.searchsorted(x, y)
            common = int((x[np.minimum(at, len(x) - 1)] == y).sum())
            keep.append(bool(_alike(common, len(x), len(y), similarity)))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _block_links(group: pa.Table, similarity: float) -> pa.Table:
    """Links from the texts on the left of one cell to the other groups on its right, one for each of those groups."""
    group = group.combine_chunks()
    left, right = [np.flatnonzero(group[side].to_numpy(zero_copy_only=False)) for side in ("is_left", "is_right")]
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["elements"]]
    length = np.array([len(x) for x in sets])
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    start = np.cumsum(length) - length
    component = np.unique(np.array([x.as_py() for x in group["component"]], dtype=object), return_inverse=True)[1]
    mine = np.concatenate([code[start[i]:start[i] + length[i]] for i in right]) if len(right) else code[:0]
    begin = np.cumsum(length[right]) - length[right]
    seen = np.zeros(code.max() + 1, dtype=np.int32)
    a, b = [], []
    for i in left if len(right) else ():
        seen[code[start[i]:start[i] + length[i]]] = 1
        common = np.add.reduceat(seen[mine], begin)
        seen[code[start[i]:start[i] + length[i]]] = 0
        hits = right[_alike(common, length[i], length[right], similarity) & (component[right] != component[i])]
        hits = hits[np.unique(component[hits], return_index=True)[1]]
        a += [i] * len(hits)
        b += hits.tolist()
    node = group["node"].combine_chunks()
    return pa.table({"a": node.take(pa.array(a, pa.int64())), "b": node.take(pa.array(b, pa.int64()))})


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS,
                           weighted: bool = False, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Classes of documents joined by chains of pairs whose similarity reaches ``similarity``.

    docs has doc_id and text. Returns one row for each input row: doc_id, class_id (the smallest
    doc_id of the class), class_size (its rows) and exact_size (the rows with the same shingles).
    A text without words, null included, is alike to nothing: class_id is its doc_id and both sizes
    are 1. Rows that repeat a doc_id each keep their own class. Other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        partial(_signature_rows, size=shingle_words, weighted=weighted, bands=bands, band_rows=band_rows),
        f"doc_id {id_type}, node binary, size long, buckets array<long>"))
    texts = signed.where("node is not null").groupBy("node").agg(F.first("size").alias("size"), F.first("buckets").alias("buckets"))
    members = texts.select("node", "size", F.explode("buckets").alias("bucket"))
    led = members.groupBy("bucket").agg(F.min(F.struct("node", "size")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    met = stored(members.join(led, "bucket").select("bucket", "n", "node", "size", "leader"))

    first_half = F.concat_ws("", *[F.substring(F.hex("node"), i, 2) for i in range(15, 0, -2)])
    wanted = key_bitmap(met.select(F.conv(first_half, 16, -10).cast("long").alias("key")), "key", bitmap_bits(met.count()))
    wanted = spark.sparkContext.broadcast(wanted)
    sets = stored(docs.select("text").mapInArrow(
        partial(_set_rows, size=shingle_words, weighted=weighted, wanted=wanted), "node binary, elements binary")
        .join(met.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]))

    close = F.least("size", "leader.size") >= similarity * F.greatest("size", "leader.size") - 1e-9
    pairs = met.where(close & (F.col("node") != F.col("leader.node"))).select(F.col("leader.node").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(pairs.join(sets.select(F.col("node").alias("b"), F.col("elements").alias("y")), "b")
                   .join(sets.select(F.col("node").alias("a"), F.col("elements").alias("x")), "a")
                   .mapInArrow(partial(_leader_links, similarity=similarity), "a binary, b binary"))
    met_nodes = met.select(F.col("node").alias("id")).distinct()
    grouped = connected_components(met_nodes, links).withColumnRenamed("id", "node")

    links = links.unionByName(_remaining_links(met, grouped, sets, similarity))
    classes = connected_components(met_nodes, links).withColumnRenamed("id", "node")
    named = signed.select("doc_id", "node").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = named.where("node is not null").groupBy("component", "node").agg(F.count("*").alias("exact_size"), F.min("doc_id").alias("least"))
    totals = sizes.groupBy("component").agg(F.sum("exact_size").alias("class_size"), F.min("least").alias("class_id"))
    return (named.join(sizes.select("node", "exact_size"), "node", "left").join(totals, "component", "left")
            .select("doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce("exact_size", F.lit(1)).alias("exact_size")))


def _remaining_links(met: DataFrame, grouped: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between the groups that are left in one bucket after all its texts met its leader."""
    inside = met.where("n > 2").select("bucket", "node", "n").join(grouped, "node")
    counted = inside.groupBy("bucket", "component").agg(F.count("*").alias("texts"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("print"))
    top = F.max(F.struct("texts", "component"))
    split = (counted.groupBy("bucket").agg(top["component"].alias("largest"), (F.sum("texts") - top["texts"]).alias("outside"),
                                           F.sum("texts").alias("texts"), F.sum("print").alias("print"), F.count("*").alias("groups"))
             .where("groups > 1").groupBy("texts", "print").agg(F.min(F.struct("bucket", "largest", "outside")).alias("one")).select("one.*"))

    def compare(blocks: pa.Table) -> pa.Table:
        return _block_links(blocks, similarity)

    return _cells(inside.join(split, "bucket")).join(sets, "node").groupBy("bucket", "i", "j").applyInArrow(compare, "a binary, b binary")


def _cells(texts: DataFrame) -> DataFrame:
    """The cells (i, j) in which the texts of each bucket are compared, each text once in a cell.

    Texts outside the largest group are dealt to the rows i of a grid and stand on the left in their
    row; all texts are dealt to its columns j and stand on the right in their column. The grid has only
    as many rows as those outside fill, so that a text is copied no more often than that.
    """
    rows, columns = [F.ceil(F.col(n) / BLOCK_TEXTS).cast("int") for n in ("outside", "n")]
    dealt = (texts.withColumns({"rows": rows, "columns": columns, "outer": F.col("component") != F.col("largest"), "hash": F.xxhash64("node")})
             .withColumns({"row": F.expr("int(pmod(hash, rows))"), "column": F.expr("int(pmod(hash, columns))")}))
    in_column = F.expr("transform(sequence(0, rows - 1), x -> struct(x AS i, column AS j, outer AND x = row AS is_left, true AS is_right))")
    in_row = F.expr("transform(filter(sequence(0, columns - 1), x -> outer AND x != column), x -> struct(row AS i, x AS j, true AS is_left, false AS is_right))")
    return dealt.select("bucket", "node", "component", F.explode(F.concat(in_column, in_row)).alias("cell")).select("bucket", "node", "component", "cell.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document, at five-word shingles and a similarity of 0.8."""
    return near_duplicate_classes(documents(spark, root, "doc_id", "text"))
