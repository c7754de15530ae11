"""BPE encoding that reuses the tokens of passages which texts have in common.

A rolling hash over the last 32 bytes cuts texts into chunks, so equal passages give equal
chunks wherever they start. A task encodes each different chunk once. The tokens around a
cut can differ from those of the uncut text: there, the stretch between the nearest two
word boundaries is encoded anew and replaces the chunks' own tokens. A boundary is a
single space between two visible ASCII characters, at which the tokenizer always starts
a new word; the stretch grows over further chunks until it finds one on either side. The
result equals the encoding of the whole text.

Chunks are shared within a task. Sending each chunk through a shuffle and its tokens
back would move more bytes than the texts have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import documents
from tidewater.llm.vocabulary import ByteLevelBpe, byte_level_bpe, file_content, tokenizer_path
from tidewater.llm.wordhash import TextBlock, byte_hash, text_blocks

CHUNK_BYTES = 1024
CACHE_BYTES = 48 << 20
_HASHED_BYTES = 32


class ChunkEncoder:
    """Encodes texts by chunks and keeps the chunks' tokens, up to a bound of memory."""

    def __init__(self, bpe: ByteLevelBpe, chunk_bytes: int = CHUNK_BYTES, cache_bytes: int = CACHE_BYTES):
        self.bpe, self.chunk_bytes, self.cache_bytes = bpe, chunk_bytes, cache_bytes
        self.lengths = np.array([len(x) for x in bpe.token_bytes], dtype=np.int64)
        self.known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.held = 0

    def _chunk(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk, and the byte offset at which each of them ends."""
        found = self.known.get(data)
        if found is None:
            ids = np.array(self.bpe.encode(data.decode()), dtype=np.uint32)
            found = ids, np.cumsum(self.lengths[ids])
            self.held += len(data) + 12 * len(ids) + 300
            if self.held > self.cache_bytes:
                self.known, self.held = {}, len(data) + 12 * len(ids) + 300
            self.known[data] = found
        return found

    def encode_block(self, block: TextBlock) -> Iterator[np.ndarray]:
        """The ids of each text of a block."""
        data = block.data
        at = np.arange(_HASHED_BYTES, len(data))
        cuts = at[byte_hash(data)(at - _HASHED_BYTES, at) % np.uint64(self.chunk_bytes) == 0] if len(at) else at
        cuts = cuts[(data[cuts] & 0xC0) != 0x80]
        visible = (data > 32) & (data < 127)
        word = np.flatnonzero((data[1:-1] == 32) & visible[:-2] & visible[2:]) + 1
        raw = data.tobytes()
        for begin, end in zip(block.text_offsets[:-1].tolist(), block.text_offsets[1:].tolist()):
            own = cuts[np.searchsorted(cuts, begin + _HASHED_BYTES):np.searchsorted(cuts, end)]
            words = word[np.searchsorted(word, begin, side="right"):np.searchsorted(word, end - 1)]
            yield self._text(raw, begin, end, own, words)

    def _text(self, raw: bytes, begin: int, end: int, cuts: np.ndarray, words: np.ndarray) -> np.ndarray:
        if not len(cuts):
            return self._chunk(raw[begin:end])[0]
        bounds = np.concatenate(([begin], words, [end]))
        before = bounds[np.searchsorted(bounds, cuts, side="right") - 1].tolist()
        after = bounds[np.searchsorted(bounds, cuts)].tolist()
        starts = [begin, *cuts.tolist()]
        parts, done = [], begin
        for start, stop, left, right in zip(starts, [*starts[1:], end], [*before, end], [*after, end]):
            if left > done:  # the chunk's own tokens hold between the boundaries next to its cuts
                ids, ends = self._chunk(raw[start:stop])
                parts.append(ids[np.searchsorted(ends, done - start, side="right"):np.searchsorted(ends, left - start, side="right")])
                done = left
            if right > done:
                parts.append(np.array(self.bpe.encode(raw[done:right].decode()), dtype=np.uint32))
                done = right
        return np.concatenate(parts)


def _encode(batches: Iterator[pa.RecordBatch], vocabulary, chunk_bytes: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    bpe = byte_level_bpe(vocabulary.value)
    encoder = ChunkEncoder(bpe, chunk_bytes)
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            texts = list(encoder.encode_block(block))
            columns = {"doc_id": batch.column(0).slice(block.first_row, len(texts)),
                       "n_tokens": pa.array([len(x) for x in texts], pa.int64()),
                       "ids": pa.array([x.astype("<u4").tobytes() for x in texts], pa.binary())}
            if with_text:
                columns["decoded"] = pa.array([decode(x, bpe) for x in texts], pa.string())
            yield pa.record_batch(columns)


def decode(ids: np.ndarray, bpe: ByteLevelBpe) -> str:
    """The text of token ids, special tokens included; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(bpe.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer: str, chunk_bytes: int = CHUNK_BYTES, with_text: bool = False) -> DataFrame:
    """doc_id, n_tokens and ids of each text; ``with_text`` adds ``decoded``, the text that the ids give back.

    docs has doc_id and text; null counts as the empty text, which has no ids. ``tokenizer`` is the
    path of a byte-level BPE vocabulary. ``ids`` is binary: unsigned 32-bit numbers, lowest byte
    first. One row for each input row; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(file_content(tokenizer))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary" + ", decoded string" * with_text
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode, vocabulary=vocabulary, chunk_bytes=chunk_bytes, with_text=with_text), schema)


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    encoded = encode_texts(documents(spark, root, "doc_id", "text"), tokenizer_path(), with_text=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
