import hashlib
import random
import re
from collections import Counter

import pyarrow as pa

from tidewater.llm.repeated_spans import documents_without_repeats, remove_repeated_spans
from tidewater.llm.wordhash import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_brute_force(rows, window):
    words = [WORD.findall(text or "") for _, text in rows]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_rows():
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "ß", "&"]
    text = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage, other = text(60), text(36)
    rows = [(i, text(pick.randrange(0, 200))) for i in range(30)]
    rows += [(100 + i, f"{text(i)} {passage}\n{text(5)}") for i in range(12)]
    rows += [(200 + i, f"{text(3)}\t{other} {text(i * 9)} {passage[:150]}") for i in range(5)]
    near = passage.split()
    near[20] = "changed"
    rows += [(300, " ".join(near)), (301, "same " * 80), (302, "a b " * 50), (303, text(34)), (304, None), (305, ""),
             (306, " \n "), (307, text(5000) + " " + passage), (None, passage), (308, text(90)), (308, text(50))]
    return rows + [rows[5], rows[31], (309, rows[7][1])]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, copy string, start int").repartition(5)
    for window, k, bits in ((35, 8, 1 << 27), (35, 8, 1 << 15), (6, 3, 1 << 20)):
        found = remove_repeated_spans(docs, window, anchor_words=k, bitmap_bits=bits).drop("kept_text").collect()
        assert sorted(map(tuple, found), key=repr) == by_brute_force(rows, window)


def test_words_with_equal_hashes_are_no_repeats(spark):
    first = "a"  # the Thue-Morse word and its inverse, which polynomial hashes modulo 2**64 can't tell apart
    while len(first) < 2048:
        first += first.translate(str.maketrans("ab", "ba"))
    second = first.translate(str.maketrans("ab", "ba"))
    hashes = []
    for block in text_blocks(pa.array([first, second])):
        block.find_words()
        hashes += block.word_hashes().tolist()
    assert hashes[0] == hashes[1]
    around = [f"w{i}" for i in range(70)]
    rows = [(1, " ".join([first] * 35)), (2, " ".join([second] * 35)), (3, " ".join([*around, first])), (4, " ".join([*around, second]))]
    found = remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).drop("kept_text").collect()
    assert sorted(map(tuple, found)) == by_brute_force(rows, 35)


def test_empty_table(spark):
    assert remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_table(spark, odd_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()]
    found = documents_without_repeats(spark, odd_root).collect()
    assert sorted(map(tuple, found), key=repr) == by_brute_force(rows, 35)
