import hashlib
import random
import re

import pytest

from tidewater.llm.periodic_runs import collapse_runs, periodic_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_brute_force(words, least_words, least_periods):
    """Every period's stretches of equal words one period apart, without those that have a shorter period too."""
    n, found = len(words), {}
    for period in range(1, n // least_periods + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(least_words, least_periods * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def expected(doc_id, text):
    words = WORD.findall(text or "")
    runs = runs_by_brute_force(words, 24, 3)
    gone = {i for s, length, p in runs for i in range(s + p, s + length)}
    best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
    lines = "".join(f"{s},{length},{p}\n" for s, length, p in runs)
    kept = " ".join(w for i, w in enumerate(words) if i not in gone)
    return (doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def test_short_sequences():
    pick = random.Random(2)
    for _ in range(3000):
        words = pick.choices("abc"[:pick.randrange(1, 4)], k=pick.randrange(0, 25))
        words = words[:pick.randrange(1, 9)] * pick.randrange(1, 5) + words
        assert periodic_runs(words, 2, 2) == runs_by_brute_force(words, 2, 2)


def made_up_texts():
    pick = random.Random(4)
    some = lambda n, k=30: " ".join(pick.choices([f"w{i}" for i in range(k)] + ["é", "中文"], k=n))
    texts = [None, "", " \n\t", "one", "a " * 23, "a " * 24, "a " * 25 + "b", "a b c d e f g h " * 3, "a b c d e f g h " * 2 + "a b c d e f g",
             "x\x1cy " * 30, "a\tb\n" * 40 + "c " * 40 + "d e f " * 30]
    for _ in range(60):
        part = some(pick.randrange(1, 40))
        texts.append(f"{some(pick.randrange(60))} {' '.join([part] * pick.randrange(1, 9))} {part[:pick.randrange(1, 60)]} {some(pick.randrange(50), 2)}")
    inner = "p q p q p q r " * 4
    return texts + [some(3000, 3), inner * 5, (inner + "s ") * 6, some(400, 200) + (" " + some(700, 500)) * 3]


def test_equals_brute_force(spark):
    rows = list(enumerate(made_up_texts())) + [(7, "a " * 24), (None, "b c " * 20), (7, "a " * 24)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id int, text string, runs string, start int").repartition(3)
    assert sorted(map(tuple, run_digests(docs).collect()), key=repr) == sorted((expected(*r) for r in rows), key=repr)


def test_collapsed_text(spark):
    row = collapse_runs(spark.createDataFrame([(1, "so " + "we go on and " * 9 + "stop")], "doc_id long, text string")).first()
    assert row["collapsed"] == "so we go on and stop" and [tuple(r) for r in row["runs"]] == [(1, 36, 4)]


def test_empty_table_and_short_runs(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert run_digests(docs).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(docs, 10)
