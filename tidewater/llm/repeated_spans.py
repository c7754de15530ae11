"""Removal of long word sequences that occur more than once in a corpus.

A window is ``window`` consecutive words of one document. Every word that lies in a
window whose word sequence also starts anywhere else is removed, the first occurrence
included.

The windows form a De Bruijn graph that is far too large to shuffle edge by edge.
It is compacted first: each window belongs to its *anchor*, the k-mer with the
smallest hash inside it, and the consecutive windows of one anchor position are one
*path*. Equal windows have equal anchors. So

* an anchor met once leads to no repeated window,
* an anchor whose occurrences all lie on one and the same path does not branch: the
  whole path repeats and is handled as one edge,
* only at anchors with several different paths are single windows compared.

Two bitmaps of fixed size tell the tasks which anchors repeat and which branch. A bit
that two anchors share costs extra rows but changes no result, as edges are always
counted exactly before anything is removed.

The word hashes only choose anchors. Whether two paths or two windows are the same is
decided by a BLAKE2b digest of the words that stand at their coordinates in the text,
so that different words with equal hashes are never taken for a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import BITMAP_BITS, documents, in_bitmap, key_bitmap
from tidewater.llm.wordhash import RunHash, TextBlock, text_blocks

WINDOW = 35
ANCHOR_WORDS = 8


def _digests(block: TextBlock, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Twelve bytes for each run of words [start, end): a digest of the words joined by single spaces."""
    size = block.word_end - block.word_start + 1
    offsets = np.concatenate(([0], np.cumsum(size)))
    words = np.full(offsets[-1], 32, dtype=np.uint8)
    inside = np.arange(offsets[-1]) - np.repeat(offsets[:-1], size)
    letter = inside < np.repeat(size - 1, size)
    words[letter] = block.data[(inside + np.repeat(block.word_start, size))[letter]]
    data = memoryview(words)
    found = [blake2b(data[a:b], digest_size=12).digest() for a, b in zip(offsets[start].tolist(), offsets[end].tolist())]
    return np.frombuffer(b"".join(found), dtype=[("edge", "<i8"), ("check", "<i4")])


def _paths(block: TextBlock, window: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of every path of a block."""
    block.find_words()
    runs = RunHash(block.word_hashes())
    n = len(block.word_start)
    none = np.zeros(0, dtype=np.int64)
    if n < window:
        return none.astype(np.uint64), none, none
    at = np.arange(n - k + 1)
    least, where = runs(at, at + k), at
    reach, width = 1, window - k + 1
    while reach < width:  # leftmost minimum over a doubling number of k-mers
        step = min(reach, width - reach)
        swap = least[step:] < least[:-step]
        least, where = np.where(swap, least[step:], least[:-step]), np.where(swap, where[step:], where[:-step])
        reach += step
    room = np.diff(block.text_words) >= window
    first, last = block.text_words[:-1][room], block.text_words[1:][room] - window
    inside = np.zeros(len(where) + 1, dtype=np.int64)
    np.add.at(inside, first, 1)
    np.add.at(inside, last + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    begins = inside.copy()
    begins[1:] &= (where[1:] != where[:-1]) | ~inside[:-1]
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= begins[1:] | ~inside[1:]
    return least[start], start, np.flatnonzero(ends) + 1 - start


def _anchor_rows(batches: Iterator[pa.RecordBatch], window: int, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            anchor, start, n = _paths(block, window, k)
            yield pa.record_batch({"anchor": anchor.view(np.int64), "path": _digests(block, start, start + n + window - 1)["edge"]})


def _edge_rows(batches: Iterator[pa.RecordBatch], window: int, k: int, repeated, branching) -> Iterator[pa.RecordBatch]:
    """One row for each path, or each window of a branching anchor, that can repeat."""
    for batch in batches:
        ids, copies = batch.column(1), batch.column(2)
        for block in text_blocks(batch.column(0)):
            anchor, start, n = _paths(block, window, k)
            seen = in_bitmap(repeated.value, anchor)
            anchor, start, n = anchor[seen], start[seen], n[seen]
            split = in_bitmap(branching.value, anchor)
            each = np.where(split, n, 1)
            first = np.repeat(np.cumsum(each) - each, each)
            begin = np.repeat(start, each) + np.arange(len(first)) - first
            words = np.repeat(np.where(split, window, n + window - 1), each)
            digest = _digests(block, begin, begin + words)
            text = np.searchsorted(block.text_words, begin, side="right") - 1
            row = pa.array(text + block.first_row)
            yield pa.record_batch({
                "edge": digest["edge"], "check": digest["check"], "doc_id": ids.take(row), "copy": copies.take(row),
                "start": (begin - block.text_words[text]).astype(np.int32), "words": words.astype(np.int32)})


def repeated_ranges(docs: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS,
                    bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """Word ranges covered by repeated windows: doc_id, copy, ranges (array of start and number of words).

    docs has doc_id and text; ``copy`` (a hash of the text) tells rows apart that share a
    doc_id. Ranges of one document may overlap. Documents without a repeated window have no row.
    """
    spark = docs.sparkSession
    texts = docs.select("text", "doc_id", F.xxhash64("text").alias("copy"))
    anchors = (texts.select("text").mapInArrow(partial(_anchor_rows, window=window, k=anchor_words), "anchor long, path long")
               .groupBy("anchor").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
               .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("branches")))
    both = anchors.persist()
    repeated = spark.sparkContext.broadcast(key_bitmap(both, "anchor", bitmap_bits))
    branching = spark.sparkContext.broadcast(key_bitmap(both.where("branches"), "anchor", bitmap_bits))
    both.unpersist()
    edges = texts.mapInArrow(
        partial(_edge_rows, window=window, k=anchor_words, repeated=repeated, branching=branching),
        f"edge long, check int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, copy long, start int, words int")
    counted = edges.groupBy("edge", "check").agg(F.count("*").alias("n")).where("n > 1").select("edge", "check")
    return (edges.join(counted, ["edge", "check"], "left_semi")
            .groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "words")).alias("ranges")))


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the covered words of each text and join the others by single spaces."""
    for batch in batches:
        ranges = batch.column("ranges")
        kept, n_words, n_removed = [], [], []
        for block in text_blocks(batch.column("text")):
            block.find_words()
            for i in range(len(block.text_offsets) - 1):
                row, first, last = block.first_row + i, block.text_words[i], block.text_words[i + 1]
                covered = np.zeros(last - first + 1, dtype=np.int64)
                if ranges[row].is_valid:
                    pairs = ranges[row].values
                    start = pairs.field("start").to_numpy()
                    np.add.at(covered, start, 1)
                    np.add.at(covered, start + pairs.field("words").to_numpy(), -1)
                stay = np.flatnonzero(np.cumsum(covered[:-1]) == 0) + first
                data = block.data[block.text_offsets[i]:block.text_offsets[i + 1]].tobytes()
                at = block.text_offsets[i]
                kept.append(b" ".join([data[s:e] for s, e in zip((block.word_start[stay] - at).tolist(), (block.word_end[stay] - at).tolist())]))
                n_words.append(int(last - first))
                n_removed.append(int(last - first - len(stay)))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW, **options) -> DataFrame:
    """Each document without the words of its repeated windows.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept_text (the remaining words joined by
    single spaces), one row for each input row. A null text has no words. Rows that repeat a
    document whole repeat its windows too, so both lose them. Other columns are ignored.
    """
    ranges = repeated_ranges(docs, window, **options)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    joined = texts.join(ranges.withColumnRenamed("doc_id", "range_id").withColumnRenamed("copy", "range_copy"),
                        F.col("doc_id").eqNullSafe(F.col("range_id")) & (F.col("copy") == F.col("range_copy")), "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(
        _without_ranges, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, "
                         "kept_sha256 string, kept_text string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to spans of 35 words that repeat, and a digest of the rest."""
    return remove_repeated_spans(documents(spark, root, "doc_id", "text")).drop("kept_text")
