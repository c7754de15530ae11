import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import language_model
from tidewater.llm.language_model import document_scores, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_base(rows):
    tokens = [(i, zlib.crc32(str(i).encode()) % 10 == 0 if i is not None else False, [*WORD.findall((t or "").translate(LOWER)), None]) for i, t in rows]
    counts = Counter(x for _, held, words in tokens if not held for x in words)
    total = sum(counts.values())
    below = total + 0.1 * (len(counts) + 1)
    return sorted(((i, held, len(words), sum(counts[x] > 0 for x in words), total, round(sum(math.log10((counts[x] + 0.1) / below) for x in words), 4))
                   for i, held, words in tokens), key=repr)


def base_columns(found):
    return sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found), key=repr)


@pytest.mark.parametrize("common_words", [0, 6, 1 << 20])
def test_base_equals_plain_counting(spark, common_words):
    rows = [(i, f"Word w{i % 7} and the  é{i % 3}\nTHE end{i}") for i in range(60)] + [(70, None), (71, ""), (None, "the the"), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(3)
    found = score_texts(docs, slot_bits=16, common_words=common_words).collect()
    assert base_columns(found) == expected_base(rows)
    assert all(r.score < 0 for r in found)


def test_model_compresses_held_out_documents(spark, odd_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()]
    found = document_scores(spark, odd_root).collect()
    assert base_columns(found) == expected_base(rows)
    held = [r for r in found if r.held_out]
    size = {i: len((t or "").encode()) for i, t in rows}
    bits = -sum(r.score for r in held) / math.log10(2) / sum(size[r.doc_id] + 1 for r in held)
    assert 1.5 < bits < 2.4  # single bytes by frequency take over four


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), slot_bits=16).count() == 0


def counted(texts, for_mixer):
    """Sums of what a task passes on, by kind and key, and how many rows the largest batch has."""
    found, largest = Counter(), 0
    for batch in language_model._count_rows(iter([pa.record_batch({"text": texts, "for_mixer": for_mixer})])):
        largest = max(largest, len(batch))
        for is_word, key, n in zip(*(column.to_pylist() for column in batch.columns)):
            found[is_word, key] += n
    return found, largest


def test_counts_passed_on_early_add_up_to_the_same(monkeypatch):
    texts = [f"word w{i % 50} and{i} " * 40 for i in range(2000)]
    for_mixer = [i % 9 == 0 for i in range(2000)]
    whole, _ = counted(texts, for_mixer)
    monkeypatch.setattr(language_model, "_HELD_KEYS", 500)
    assert counted(texts, for_mixer)[0] == whole
    assert sum(n for (is_word, _), n in whole.items() if is_word) == 2000 * 120
    assert sum(n for (is_word, _), n in whole.items() if not is_word) == sum(len(t) + 1 for t, out in zip(texts, for_mixer) if not out)


def test_counting_takes_little_memory():
    letters = np.random.RandomState(5).choice(np.frombuffer(b"etaoinshr   ", np.uint8), (3000, 4000))  # made up for the test
    batch = pa.record_batch({"text": [row.tobytes().decode() for row in letters], "for_mixer": [False] * 3000})
    tracemalloc.start()
    largest = max(map(len, language_model._count_rows(iter([batch]))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert largest < 500_000
    assert peak < 130e6
