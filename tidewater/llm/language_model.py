"""Log probabilities of texts under a byte model that mixes hashed-context bit predictors.

Each byte is predicted bit by bit. Five predictors hold how often a bit was set after a
context, in one table of fixed size that all hashed contexts share: the last one, two, three and
five bytes, and the word so far. A logistic mixer adds up the predictions with weights that
a gate chooses by the bit's place, by how many contexts are known and by how sure the word
so far is. The mixer learns online:
tasks update their copies text block by text block and the copies are averaged. At last,
a table corrects the mixed probability to what was really seen at that level.

Most training texts fill the predictors; a tenth of all texts only trains the mixer and
the correction, which would trust long contexts too much on texts that they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import documents, stored
from tidewater.llm.wordhash import TextBlock, byte_hash, mix, text_blocks, text_ranges

HISTORY = 5
LENGTHS = (1, 2, 3, 5)
PREDICTORS = len(LENGTHS) + 1
SLOT_BITS = 24
COMMON_WORDS = 1 << 19
_PIECE = 1 << 15
_BORDER = 255  # in no UTF-8 text; stands before and after each text
_LEVELS = 33
_TRUST = (1.0, 2.5, 4.5)  # log odds of the word so far that part the mixer's gates
_GATES = (PREDICTORS + 1) * (len(_TRUST) + 1)
_STEPS = 1 << 14  # of mixed log odds between -12 and 12, for which costs are worked out once
_SUMS = 16
_AT_ONCE = 1 << 14  # grams whose arrays fit a core's cache together
_HELD_KEYS = 3_000_000
_SHARES = 16  # of the held keys, which are added up one after another
_PART_BYTES = 1 << 17  # of texts whose grams are made together
_BLOCK_BYTES = 1 << 18  # of texts that are counted or scored together


# ------------------------------------------------------------------ counts

def _grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the block's texts and their ends, with what stands before it, and the text it is from.

    A gram holds the byte, the five before it, and 15 bits of a hash of the word so far where that is longer.
    """
    offsets = block.text_offsets
    n = np.diff(offsets) + 1
    gram = np.empty(n.sum(), dtype=np.uint64)
    for first, end in text_ranges(offsets, _PART_BYTES):  # the arrays of a whole block would take many times its size
        gram[offsets[first] + first:offsets[end] + end] = _part_grams(block.data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
    return gram, np.repeat(np.arange(len(n)), n)


def _part_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letters = np.insert(data, np.repeat(offsets, HISTORY), _BORDER)
    n = np.diff(offsets) + 1
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(text)) + HISTORY + text * (HISTORY - 1)
    outside = (letters <= 32) | (letters == _BORDER)
    start = np.maximum.accumulate(np.where(outside, np.arange(1, len(letters) + 1), 0))[at - 1]
    long = at - start > HISTORY
    wide = letters.astype(np.uint64)
    gram = wide[at] | np.uint64(1 << 63)
    for i in range(1, HISTORY + 1):
        gram |= wide[at - i] << np.uint64(8 * i)
    gram[long] |= (byte_hash(letters)(start[long], at[long]) >> np.uint64(49)) << np.uint64(48)
    return gram


class _Counts:
    """Counts of keys, held in shares by key, so that adding up a share takes little memory beside them."""

    def __init__(self, is_word: bool):
        self.is_word, self.held, self.shares = is_word, 0, [[] for _ in range(_SHARES)]

    def add(self, values: np.ndarray) -> None:
        code, keys = pd.factorize(values)
        counts = np.bincount(code, minlength=len(keys)).astype(np.int64)
        share = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint8) % _SHARES
        order, ends = np.argsort(share, kind="stable"), np.cumsum(np.bincount(share, minlength=_SHARES))
        for held, own in zip(self.shares, np.split(order, ends[:-1])):
            held.append((keys[own], counts[own]))
        self.held += len(keys)

    def add_up(self) -> None:
        """Hold each key once."""
        self.held = 0
        for held in self.shares:
            if held:
                keys, counts = map(np.concatenate, zip(*held))
                code, unique = pd.factorize(keys)
                held[:] = [(unique, np.bincount(code, counts, len(unique)).astype(np.int64))]
                self.held += len(unique)

    def taken(self) -> Iterator[pa.RecordBatch]:
        """The counts, share by share; none are held afterwards."""
        self.add_up()
        for held in self.shares:
            for keys, counts in held:
                yield pa.record_batch({"is_word": np.full(len(keys), self.is_word), "key": keys.view(np.int64), "n": counts})
            held.clear()
        self.held = 0


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (is_word) and grams in the texts of a task; grams leave out the texts that train the mixer."""
    words, grams = _Counts(True), _Counts(False)
    for batch in batches:
        for_mixer = batch.column(1).to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column(0), lower_case=True, size=_BLOCK_BYTES):
            block.find_words()
            words.add(block.word_hashes())
            gram, text = _grams(block)
            grams.add(gram[~for_mixer[block.first_row:][text].astype(bool)])
            if words.held + grams.held > _HELD_KEYS:
                words.add_up()
                grams.add_up()
                if words.held + grams.held > _HELD_KEYS * 2 // 3:
                    yield from words.taken()
                    yield from grams.taken()
    yield from words.taken()
    yield from grams.taken()


def _slots(gram: np.ndarray, slot_bits: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Bit place, predictor, table slot and the bit itself, for each bit of each gram's last byte."""
    byte = gram & np.uint64(255)
    before = (gram >> np.uint64(8)) & np.uint64((1 << 8 * HISTORY) - 1)
    contexts = [mix((before & np.uint64((1 << 8 * n) - 1)) + np.uint64(n << 56)) for n in LENGTHS]
    word, inside = (gram >> np.uint64(8)) & np.uint64(0x7FFF << 40), np.ones(len(gram), dtype=bool)
    for i in range(HISTORY):
        letter = (before >> np.uint64(8 * i)) & np.uint64(255)
        inside &= (letter > 32) & (letter != _BORDER)
        word |= np.where(inside, letter << np.uint64(8 * i), np.uint64(0))
    contexts.append(mix(word + np.uint64(99 << 56)))
    for place in range(8):
        node = (byte >> np.uint64(8 - place)) | np.uint64(1 << place)
        bit = ((byte >> np.uint64(7 - place)) & np.uint64(1)).astype(np.float32)
        for order, context in enumerate(contexts):
            yield place, order, ((context + node * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - slot_bits)).astype(np.int64), bit


def _slot_rows(batches: Iterator[pa.RecordBatch], slot_bits: int) -> Iterator[pa.RecordBatch]:
    """What a task's grams add to the table, in pieces: the slots, how often each was seen, and how often its bit was set."""
    seen, ones = np.zeros((2, 1 << slot_bits), dtype=np.float32)
    for batch in batches:
        gram, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy().astype(np.float32)
        for _, _, slot, bit in _slots(gram, slot_bits):
            np.add.at(seen, slot, n)
            np.add.at(ones, slot, n * bit)
    for piece in range(len(seen) // _PIECE):
        part = slice(piece * _PIECE, (piece + 1) * _PIECE)
        slot = np.flatnonzero(seen[part])
        if len(slot):
            yield pa.record_batch({"piece": pa.array([piece], pa.int64()), "slots": pa.array([slot.astype(np.uint16).tobytes()]),
                                   "seen": pa.array([seen[part][slot].tobytes()]), "ones": pa.array([ones[part][slot].tobytes()])})


def _table_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The log odds of the slots of whole pieces; zero where nothing was seen."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            total = sums.setdefault(row["piece"], np.zeros((2, _PIECE)))
            total[:, np.frombuffer(row["slots"], np.uint16)] += [np.frombuffer(row[x], np.float32) for x in ("seen", "ones")]
    for piece, (seen, ones) in sums.items():
        odds = np.log((ones + 0.4) / (np.maximum(seen - ones, 0) + 0.4)).astype(np.float16)
        yield pa.record_batch({"piece": pa.array([piece], pa.int64()), "odds": pa.array([odds.tobytes()])})


# ------------------------------------------------------------------ mixer

@dataclass(frozen=True)
class Mixer:
    """Weights by predictor and gate (bit place, number of known contexts, how sure the word so far is), and the correction by bit place and level."""

    weights: np.ndarray
    correction: np.ndarray

    @staticmethod
    def new() -> Mixer:
        levels = np.linspace(-8, 8, _LEVELS)
        return Mixer(np.full((PREDICTORS, 8 * _GATES), 0.4, dtype=np.float32), np.tile(1 / (1 + np.exp(-levels)), (8, 1)))


def _inputs(gram: np.ndarray, odds: np.ndarray, slot_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Bit place, the predictors' log odds (one row each), the gate and the bit of each gram, one place after another."""
    x = np.empty((PREDICTORS, len(gram)), dtype=np.float32)
    for place, order, slot, bit in _slots(gram, slot_bits):
        x[order] = odds[slot]
        if order == PREDICTORS - 1:
            gate = np.full(len(gram), place * _GATES, dtype=np.int64)
            for row in x:
                gate += (row != 0) * (len(_TRUST) + 1)
            sure = np.abs(x[-1])
            for level in _TRUST:
                gate += sure > level
            yield place, x, gate, bit


def _mixed(weights: np.ndarray, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
    """The predictors' log odds, added up with the weights of each gate."""
    total = weights[0][gate] * x[0]
    for order in range(1, PREDICTORS):
        total += weights[order][gate] * x[order]
    return total


def _corrected(mixed: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The probability that the correction gives at a mixed log odds, between its two nearest levels."""
    at = (np.clip(mixed, -7.999, 7.999) + 8) * ((_LEVELS - 1) / 16)
    low = at.astype(np.int64)
    fine = table[low] * (low + 1 - at) + table[low + 1] * (at - low)
    return np.clip(0.5 * fine + 0.5 / (1 + np.exp(-np.clip(mixed, -12, 12))), 1e-5, 1 - 1e-5)


def _train_rows(batches: Iterator[pa.RecordBatch], odds, mixer: Mixer, slot_bits: int) -> Iterator[pa.RecordBatch]:
    """Learn from the texts of a task: its weights, how much it read, and the bits seen at each level."""
    weights, seen, read = mixer.weights.copy(), np.zeros((2, 8, _LEVELS)), 0
    for batch in batches:
        for block in text_blocks(batch.column(0), lower_case=True):
            code, gram = pd.factorize(_grams(block)[0])
            n = np.bincount(code, minlength=len(gram)).astype(np.float32)
            read += len(code)
            cuts = np.linspace(0, len(gram), 9).astype(int)
            for place, x, gate, bit in _inputs(gram, odds.value, slot_bits):
                own = slice(place * _GATES, (place + 1) * _GATES)
                for part in map(slice, cuts[:-1], cuts[1:]):
                    p = 1 / (1 + np.exp(-np.clip(_mixed(weights, x[:, part], gate[part]), -12, 12)))
                    at, miss, spread = gate[part] - own.start, n[part] * (bit[part] - p), n[part] * np.maximum(p * (1 - p), 0.01)
                    for order, value in enumerate(x[:, part]):  # a damped Newton step for each gate
                        slope, bend = np.bincount(at, miss * value, _GATES), np.bincount(at, spread * value * value, _GATES)
                        weights[order, own] += 0.25 * slope / (bend + 10)
                level = np.rint((np.clip(_mixed(weights, x, gate), -8, 8) + 8) * ((_LEVELS - 1) / 16)).astype(np.int64)
                seen[0, place] += np.bincount(level, n * bit, _LEVELS)
                seen[1, place] += np.bincount(level, n, _LEVELS)
    if read:
        yield _learned(read, weights * float(read), seen)


def _learned(read: int, weights: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"read": pa.array([read], pa.int64()), "weights": pa.array([weights.astype(np.float64).tobytes()]),
                            "seen": pa.array([seen.tobytes()])})


def _added(rows: Iterator[dict]) -> tuple[int, np.ndarray, np.ndarray]:
    """The sums of what several tasks learned."""
    read, weights, seen = 0, np.zeros((PREDICTORS, 8 * _GATES)), np.zeros((2, 8, _LEVELS))
    for row in rows:
        read += row["read"]
        weights += np.frombuffer(row["weights"]).reshape(weights.shape)
        seen += np.frombuffer(row["seen"]).reshape(seen.shape)
    return read, weights, seen


def _added_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _learned(*_added(row for batch in batches for row in batch.to_pylist()))


def _trained(texts: DataFrame, odds, mixer: Mixer, slot_bits: int) -> Mixer:
    """The mixer after one more pass over the texts. All tasks learn at once; a few others add up their small results."""
    schema = "read long, weights binary, seen binary"
    learned = texts.mapInArrow(partial(_train_rows, odds=odds, mixer=mixer, slot_bits=slot_bits), schema)
    read, weights, seen = _added(learned.repartition(_SUMS).mapInArrow(_added_rows, schema).collect())
    if not read:
        return mixer
    start = Mixer.new().correction
    return replace(mixer, weights=(weights / read).astype(np.float32), correction=(seen[0] + 20 * start) / (seen[1] + 20))


# ------------------------------------------------------------------ scores

@dataclass(frozen=True)
class WordBase:
    """The commonest training words (sorted hashes) with their counts, and the sums over all words."""

    words: np.ndarray
    counts: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    def log_p(self, count):
        return np.log10((count + 0.1) / (self.n_tokens + 0.1 * (self.n_distinct + 1)))


class GramCosts:
    """log10 probabilities of grams; those computed last are kept in a table of fixed size."""

    def __init__(self, mixer: Mixer, odds: np.ndarray, slot_bits: int, kept_bits: int = 22):
        self.mixer, self.odds, self.slot_bits, self.shift = mixer, odds, slot_bits, np.uint64(64 - kept_bits)
        self.grams = np.zeros(1 << kept_bits, dtype=np.uint64)  # no gram is zero: the top bit is set in all
        self.costs = np.zeros(1 << kept_bits, dtype=np.float64)
        p = np.stack([_corrected(np.linspace(-12, 12, _STEPS), table) for table in mixer.correction])
        self.bit_costs = np.log10(np.concatenate([1 - p, p], axis=1)).astype(np.float32)  # by bit place; unset bits first

    def __call__(self, gram: np.ndarray) -> np.ndarray:
        slot = (mix(gram) >> self.shift).astype(np.int64)
        cost = self.costs[slot]
        other = np.flatnonzero(self.grams[slot] != gram)
        code, new = pd.factorize(gram[other])
        found = np.concatenate([self._compute(new[i:i + _AT_ONCE]) for i in range(0, len(new), _AT_ONCE)] or [np.zeros(0)])
        cost[other] = found[code]
        slot = (mix(new) >> self.shift).astype(np.int64)
        self.grams[slot], self.costs[slot] = new, found
        return cost


    def _compute(self, gram: np.ndarray) -> np.ndarray:
        cost = np.zeros(len(gram))
        for place, x, gate, bit in _inputs(gram, self.odds, self.slot_bits):
            step = (np.clip(_mixed(self.mixer.weights, x, gate), -12, 12) + 12) * ((_STEPS - 1) / 24) + 0.5
            cost += self.bit_costs[place][step.astype(np.int64) + bit.astype(np.int64) * _STEPS]
        return cost


def _score_rows(batches: Iterator[pa.RecordBatch], odds, base, mixer: Mixer, slot_bits: int) -> Iterator[pa.RecordBatch]:
    common: WordBase = base.value
    costs = GramCosts(mixer, odds.value, slot_bits)
    for batch in batches:
        for block in text_blocks(batch.column(0), lower_case=True, size=_BLOCK_BYTES):
            n_texts = len(block.text_offsets) - 1
            gram, text = _grams(block)
            block.find_words()
            n_words = np.diff(block.text_words)
            of = np.repeat(np.arange(n_texts), n_words)
            words, unique = pd.factorize(block.word_hashes())
            near = np.minimum(np.searchsorted(common.words, unique), max(len(common.words) - 1, 0))
            known = common.words[near] == unique if len(common.words) else np.zeros(len(unique), dtype=bool)
            log_p = np.where(known, common.log_p(common.counts[near] if len(common.words) else 0), 0)
            rare = np.flatnonzero(~known[words])
            end = common.log_p(common.n_texts)
            yield pa.record_batch({
                "doc_id": batch.column(1).slice(block.first_row, n_texts), "held_out": batch.column(2).slice(block.first_row, n_texts),
                "n_tokens": pa.array(n_words + 1), "common": pa.array(np.bincount(of, known[words], n_texts).astype(np.int64) + (common.n_texts > 0)),
                "common_score": pa.array(np.bincount(of, log_p[words], n_texts) + end),
                "score": pa.array(np.bincount(text, costs(gram), n_texts)),
                "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(of[rare], np.arange(n_texts + 1)).astype(np.int32)),
                                                 pa.array(unique[words[rare]].view(np.int64)))})


def score_texts(docs: DataFrame, held_out: str = "crc32(CAST(doc_id AS STRING)) % 10 = 0", slot_bits: int = SLOT_BITS,
                common_words: int = COMMON_WORDS) -> DataFrame:
    """Score every text with a model trained on the rows for which ``held_out`` isn't true.

    docs has doc_id and text; A to Z are lower-cased, null counts as the empty text. Returns for each
    input row doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability of the tokens by smoothed frequency) and score (log10
    probability of the text and its end under the model). Other columns are ignored. Words are
    compared by a 64-bit hash.
    """
    spark = docs.sparkSession
    held = F.coalesce(F.expr(held_out), F.lit(False))
    for_mixer = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 1, F.lit(False))
    texts = docs.select("text", "doc_id", held.alias("held_out"), for_mixer.alias("for_mixer"))
    training = texts.where(~F.col("held_out"))

    # Grams with the same three bytes before the last one meet in a task, so that tasks have few slots of the table in common.
    counted = stored(training.select("text", "for_mixer").mapInArrow(_count_rows, "is_word boolean, key long, n long")
                     .withColumn("part", F.shiftright("key", 8).bitwiseAND(0xFFFFFF)).repartition("part")
                     .groupBy("part", "is_word", "key").agg(F.sum("n").alias("n")).drop("part"))
    words = counted.where("is_word").select(F.col("key").alias("word"), "n")
    by_count = words.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    fits = by_count["n"][by_count["words"].cumsum() <= common_words]
    least = int(fits.min()) if len(fits) else 2**62
    top = words.where(F.col("n") >= least).toArrow()  # common_words rows at most
    common = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    n_texts = training.count()
    base = WordBase(common[order], top["n"].to_numpy()[order], n_texts,
                    int((by_count["n"] * by_count["words"]).sum()) + n_texts, int(by_count["words"].sum()) + (n_texts > 0))

    slots = counted.where("NOT is_word").select("key", "n").mapInArrow(
        partial(_slot_rows, slot_bits=slot_bits), "piece long, slots binary, seen binary, ones binary")
    table = np.zeros(1 << slot_bits, dtype=np.float16)
    for row in slots.repartition("piece").mapInArrow(_table_rows, "piece long, odds binary").toLocalIterator():
        at = row["piece"] * _PIECE
        table[at:at + _PIECE] = np.frombuffer(row["odds"], dtype=np.float16)
    odds = spark.sparkContext.broadcast(table)

    mixer = Mixer.new()
    for _ in range(2):
        mixer = _trained(training.where("for_mixer").select("text"), odds, mixer, slot_bits)

    scored = texts.select("text", "doc_id", "held_out").mapInArrow(
        partial(_score_rows, odds=odds, base=spark.sparkContext.broadcast(base), mixer=mixer, slot_bits=slot_bits),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, common long, common_score double, "
        "score double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    other = scored.select("row", F.explode("rare").alias("word")).join(words.where(F.col("n") < least), "word", "left")
    smoothing = base.n_tokens + 0.1 * (base.n_distinct + 1)
    rare = other.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / smoothing)).alias("rare_score"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(base.n_tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents; a tenth of them is held out of the training."""
    return score_texts(documents(spark, root, "doc_id", "text"))
