"""Stretches of a text that repeat the same words over and over, and texts with all but the first copy removed.

Every maximal repetition holds a Lyndon root: a word sequence, one period long, that is smaller than
all its proper suffixes in one of two opposite orders. The longest Lyndon word at each place therefore gives a
candidate period; common extensions to both sides, read from the suffix trees of the text and of its
reversal, tell how far it holds.

A run of ``least_words`` words and three periods repeats each of its sequences of eight words within itself. Trees are
built only for stretches where every such sequence occurs twice in the text; no run begins or ends outside one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.suffix_tree import SuffixTree
from tidewater.llm.wordhash import RunHash, TextBlock, mix, text_blocks

LEAST_WORDS, LEAST_PERIODS = 24, 3
_SEQUENCE = 8

Run = tuple[int, int, int]  # first word, length and period, in words


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place the next one with a lower rank, or the end."""
    out, waiting = [len(rank)] * len(rank), []
    for i, r in enumerate(rank.tolist()):
        while waiting and waiting[-1][1] > r:
            out[waiting.pop()[0]] = i
        waiting.append((i, r))
    return np.array(out, dtype=np.int64)


def periodic_runs(words: Sequence, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[Run]:
    """All maximal runs of ``least_words`` words and ``least_periods`` periods (two at least), in order."""
    numbers = {}
    symbols = [numbers.setdefault(word, len(numbers) + 1) for word in words]
    n = len(symbols)
    if n < 2:
        return []
    ahead, behind = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for rank in ahead.ranks():
        root_end = _next_smaller(rank)
        i = np.flatnonzero(root_end < n)
        j = root_end[i]
        end = j + ahead.common_extension(i, j)
        start = i.copy()
        inner = np.flatnonzero(i > 0)
        start[inner] -= behind.common_extension(n - i[inner], n - j[inner])
        period = j - i
        long = end - start >= np.maximum(least_words, least_periods * period)
        found.append(np.stack((start, end - start, period), axis=1)[long])
    return sorted({tuple(run) for part in found for run in part.tolist()}, key=lambda run: (run[0], run[2]))


def _stretches(block: TextBlock, least: int) -> Iterator[tuple[int, int, int]]:
    """Text number, first and last word (exclusive) of the places that may hold a run."""
    if len(block.word_start) < least:
        return
    text = np.repeat(np.arange(len(block.text_words) - 1), np.diff(block.text_words))
    start = np.arange(len(text) - _SEQUENCE + 1)
    inside = text[start] == text[start + _SEQUENCE - 1]
    key = RunHash(block.word_hashes())(start, start + _SEQUENCE) ^ mix(text[start].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    equal = key[order][1:] == key[order][:-1]
    again = np.zeros(len(start) + 2, dtype=bool)
    again[1 + order[1:][equal]] = True
    again[1 + order[:-1][equal]] = True
    again[1:-1] &= inside
    change = np.flatnonzero(again[1:] != again[:-1])
    for begin, end in zip(change[::2].tolist(), change[1::2].tolist()):
        cuts = [begin, *(begin + 1 + np.flatnonzero(np.diff(text[begin:end]))).tolist(), end]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if high - low + _SEQUENCE - 1 >= least:
                yield int(text[low]), low, high + _SEQUENCE - 1


def _collapse(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            block.find_words()
            n = len(block.text_offsets) - 1
            runs: list[list[Run]] = [[] for _ in range(n)]
            raw = block.data.tobytes()
            words = [None] * n
            for text, low, high in _stretches(block, least_words):
                if words[text] is None:
                    words[text] = raw[block.text_offsets[text]:block.text_offsets[text + 1]].split()
                first = low - int(block.text_words[text])
                runs[text] += [(first + s, length, p) for s, length, p in
                               periodic_runs(words[text][first:first + high - low], least_words)]
            kept = []
            for text in range(n):
                own = words[text] or raw[block.text_offsets[text]:block.text_offsets[text + 1]].split()
                if runs[text]:
                    gone = np.zeros(len(own), dtype=bool)
                    for start, length, period in runs[text]:
                        gone[start + period:start + length] = True
                    own = [own[i] for i in np.flatnonzero(~gone).tolist()]
                kept.append(b" ".join(own))
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(block.first_row, n),
                "runs": pa.array([[dict(zip(("start", "length", "period"), run)) for run in r] for r in runs], run_type),
                "strongest": pa.array([_strongest(r) for r in runs], run_type.value_type),
                "collapsed": pa.array(kept, pa.binary()).cast(pa.string())})


def _strongest(runs: list[Run]) -> dict | None:
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    return best and dict(zip(("start", "length", "period"), best))


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, runs, strongest and collapsed of each text in docs (doc_id, text).

    Words are what white space separates, numbered from 0. ``runs`` holds start, length and
    period of every stretch of at least ``least_words`` (24 or more) words and three periods that no
    neighbouring word extends, by start, then period. ``strongest`` is the one with the most periods (ties:
    first start, then shortest period), null without a run. ``collapsed`` is the text with each run
    cut to its first period, words joined by one space. Null and empty texts have no run and an empty collapsed text.
    One row for each input row, repeated ones too; other columns are ignored. A task holds the
    words of one text at a time.
    """
    if least_words < LEAST_WORDS:
        raise ValueError(f"runs of less than {LEAST_WORDS} words are not searched")
    run = "struct<start:long, length:long, period:long>"
    return docs.select("doc_id", "text").mapInArrow(
        partial(_collapse, least_words=least_words),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<{run}>, strongest {run}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The strongest run of each text, and digests of all its runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
