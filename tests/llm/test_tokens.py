import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from tidewater.llm import token_counts
from tidewater.llm.chunked_bpe import ChunkEncoder, document_round_trips, encode_texts
from tidewater.llm.token_counts import count_tokens, document_token_counts
from tidewater.llm.vocabulary import byte_level_bpe, file_content, tokenizer_path
from tidewater.llm.wordhash import text_blocks

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "tabs\t\tand\nlines\r\n\n", "don't we'll I'M", "é ß 中文字符没有空格" * 30,
             "x" * 5000, "<|endoftext|>", "a<|endoftext|> b <|endoftext|>", "emoji 🙂🙂  nbsp  em", "\x00\x1c\x85 odd", "12345 6.7e8 !!! ?",
             "word " * 900, " " * 700 + "x"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def made_up_texts(n=150):
    pick = random.Random(11)
    pieces = ["the ", "token", " of", "  ", "\n", "é", "ß ", "12", " 7", "!", "'s", " 's", "中", " ", "<|endoftext|>", "Zz", ", ", ".", "🙂", "\t"]
    shared = "".join(pick.choices(pieces, k=800))
    return ODD_TEXTS + ["".join(pick.choices(pieces, k=pick.randrange(400))) + shared * (i % 3 == 0) for i in range(n)]


def test_chunks_give_the_same_ids_as_whole_texts(library):
    import pyarrow as pa
    texts = made_up_texts()
    for chunk_bytes in (8, 64, 1024):
        encoder = ChunkEncoder(byte_level_bpe(file_content(tokenizer_path())), chunk_bytes, cache_bytes=50_000)
        found = [x.tolist() for block in text_blocks(pa.array(texts)) for x in encoder.encode_block(block)]
        assert found == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def expected_round_trip(library, doc_id, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    decoded = library.decode(ids, skip_special_tokens=False)
    return doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def test_round_trips_of_documents(spark, odd_root, library):
    rows = spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()
    found = sorted(map(tuple, document_round_trips(spark, odd_root).collect()), key=repr)
    assert found == sorted((expected_round_trip(library, *row) for row in rows), key=repr)


def test_encoding_of_odd_rows(spark, library):
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, ids string")
    found = encode_texts(docs, tokenizer_path(), with_text=True).collect()
    assert sorted((r.decoded for r in found)) == sorted(t or "" for t in ODD_TEXTS)
    assert encode_texts(docs.limit(0), tokenizer_path()).count() == 0


def test_token_counts_of_documents(spark, odd_root, library):
    rows = spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()
    count = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    found = sorted(map(tuple, document_token_counts(spark, odd_root).collect()), key=repr)
    assert found == sorted(((*c, c[2] > 512) for c in count), key=repr)


def test_later_runs_use_the_counts_of_documents(spark, odd_root, monkeypatch):
    folders, sizes = [], []
    monkeypatch.setattr(token_counts, "count_tokens", lambda *args: folders.append(args[2]) or count_tokens(*args))
    for _ in range(2):
        document_token_counts(spark, odd_root)
        sizes.append(spark.read.parquet(folders[-1]).count())
    assert folders[0] == folders[1] and sizes[0] == sizes[1] > 0


def test_cache_encodes_only_new_texts(spark, tmp_path, library):
    cache = str(tmp_path / "counts")
    docs = spark.createDataFrame([(1, "one text"), (2, "one text"), (3, None), (3, "another")], "doc_id long, text string")
    assert count_tokens(docs.limit(0), tokenizer_path(), cache).count() == 0
    first = count_tokens(docs, tokenizer_path(), cache).collect()
    assert spark.read.parquet(cache).count() == 3
    assert sorted(count_tokens(docs.unionAll(docs), tokenizer_path(), cache).collect()) == sorted(first * 2)
    assert spark.read.parquet(cache).count() == 3
    other = os.path.join(os.path.dirname(tokenizer_path()), "piece_bpe_32k.model")
    assert count_tokens(docs, other, cache).count() == 4
    assert spark.read.parquet(cache).count() == 6


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" * 1_000_000, "end." + "\n" * 1_000_000 + "Start <|endoftext|>"])
def test_very_long_runs_of_one_character(spark, library, text, tmp_path):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ids = library.encode(text, add_special_tokens=False).ids
    row = encode_texts(docs, tokenizer_path(), with_text=True).first()
    assert struct.unpack(f"<{row['n_tokens']}I", row["ids"]) == tuple(ids) and row["decoded"] == text
    assert count_tokens(docs, tokenizer_path(), str(tmp_path / "cache")).first()["n_tokens"] == len(ids)
