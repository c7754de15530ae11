import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tidewater.llm.content_sort import document_exact_duplicates, exact_duplicates
from tidewater.llm.quality_votes import document_quality, good_documents, judge_quality
from tidewater.llm.source_mixing import document_mixture, leaf_budgets, mix_to_weights

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# ------------------------------------------------------------------ exact duplicates

def expected_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    largest = lambda ids: max((i for i in ids if i is not None), default=None)
    return sorted(((i, largest(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids), key=repr)


def check_duplicates(found, rows):
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == expected_duplicates(rows)
    kept = Counter(r.text_sha256 for r in found if r.kept)
    assert set(kept) == {r.text_sha256 for r in found} and set(kept.values()) <= {1}
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_duplicates_with_a_hot_text(spark):
    rows = [(i, "Hot text") for i in range(-200, 200)] + [(1000 + i, f"hot text {i % 50}") for i in range(150)]
    rows += [(2000, None), (2001, ""), (None, "A"), (None, "a"), (3, "a"), (3, "a"), (199, "hot TEXT"), (5, "É"), (6, "é"), (7, "x" * 20000)]
    docs = spark.createDataFrame([(*r, 1, "g") for r in rows], "doc_id long, text string, range int, group string").repartition(4)
    check_duplicates(exact_duplicates(docs).collect(), rows)
    with_rows = exact_duplicates(docs, with_rows=True).where("kept").select("row.*")
    assert with_rows.columns == docs.columns and with_rows.count() == len({(t or "").translate(LOWER) for _, t in rows})
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_of_documents(spark, odd_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()]
    check_duplicates(document_exact_duplicates(spark, odd_root).collect(), rows)


# ------------------------------------------------------------------ quality

def expected_measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def check_measures(found, rows):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(((r.doc_id, *(r[c] for c in columns)) for r in found), key=repr) == sorted(((i, *expected_measures(t)) for i, t in rows), key=repr)
    assert not any(r.kept and r.base_failed for r in found)


def test_quality_measures(spark, odd_root):
    rows = [(1, None), (2, ""), (3, "\n \n"), (4, "a b c d e a b c d e f"), (5, "x " * 30), (6, "one\none\n one\n\x0btwo\r\n#|é"), (6, "a"), (None, "b c")]
    docs = spark.createDataFrame([(*r, "m") for r in rows], "doc_id long, text string, measures string")
    check_measures(judge_quality(docs).collect(), rows)
    assert judge_quality(docs.limit(0)).count() == 0 and good_documents(docs).columns == docs.columns
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()]
    check_measures(document_quality(spark, odd_root).collect(), rows)


def test_quality_agrees_with_labels_it_never_saw(spark, small_root):
    root = small_root.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").selectExpr("doc_id", "quality AS label")
    judged = document_quality(spark, root).join(labels, "doc_id").where("n_words >= 10").select("kept", "label")
    seen = Counter((r.label, r.kept) for r in judged.collect())
    assert seen[1, True] >= 0.98 * (seen[1, True] + seen[1, False])
    assert seen[0, False] >= 0.9 * (seen[0, True] + seen[0, False])


# ------------------------------------------------------------------ mixing

def poured(budget, children):
    """Share a budget among (capacity, weight) step by step, handing shortages to the others."""
    given, left = [0.0] * len(children), budget
    open_ = [i for i, (c, w) in enumerate(children) if w > 0 and c > 0]
    while open_ and left > 1e-9:
        total = sum(children[i][1] for i in open_)
        add = {i: min(left * children[i][1] / total, children[i][0] - given[i]) for i in open_}
        for i, x in add.items():
            given[i] += x
        left -= sum(add.values())
        open_ = [i for i in open_ if children[i][0] - given[i] > 1e-9]
    return given


@pytest.mark.parametrize("total", [10.0, 400.0, 900.0, 5000.0])
def test_budgets_equal_step_by_step_sharing(spark, total):
    pick = random.Random(2)
    leaves = [(d, s, float(pick.randrange(1, 300))) for d in ("p", "q", "r") for s in "abcde"[:pick.randrange(1, 6)]]
    weights = {"domain": {"p": 5, "q": 1, "r": 0}}
    frame = spark.createDataFrame(leaves, "domain string, source string, capacity double")
    found = {(r.domain, r.source): r.budget for r in leaf_budgets(frame, total, ("domain", "source"), weights).collect()}
    domains = sorted({d for d, _, _ in leaves})
    tops = poured(total, [(sum(c for x, _, c in leaves if x == d), weights["domain"][d]) for d in domains])
    for d, budget in zip(domains, tops):
        own = [(s, c) for x, s, c in leaves if x == d]
        for (s, _), share in zip(own, poured(budget, [(c, 1) for _, c in own])):
            assert found.get((d, s), 0) == pytest.approx(share)


def test_mixture_reaches_its_weights(spark):
    rows = [(i, "a" if i % 10 else "b", 5 + i % 7) for i in range(5000)] + [(9000, None, 10), (9001, "a", None), (9001, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens int")
    weights = {"source": {"a": 1, "b": 1}}
    mixed = mix_to_weights(docs, weights, ("source",), budget_share=0.5, epochs=3)
    tokens = Counter()
    for r in mixed.collect():
        tokens[r.source] += r.copies * r.n_tokens
    total = sum(n or 0 for *_, n in rows) / 2
    assert mixed.columns == [*docs.columns, "copies"] and set(tokens) == {"a", "b"}
    assert total / 2 <= tokens["a"] < total / 2 + 12 and total / 2 <= tokens["b"] < total / 2 + 12
    assert sorted(mixed.collect()) == sorted(mix_to_weights(docs.repartition(7), weights, ("source",), 0.5, 3).collect())
    assert mix_to_weights(docs.limit(0), weights, ("source",)).count() == 0


def test_shortage_of_unweighted_values_reaches_siblings(spark):
    leaves = [("short", "en", 2.0), ("short", "zh", 8.0), ("article", "en", 500.0), ("article", "zh", 500.0)]
    weights = {"domain": {"short": 0.2, "article": 0.5}, "lang": {"en": 1.0}}
    frame = spark.createDataFrame(leaves, "domain string, lang string, capacity double")
    found = {(r.domain, r.lang): r.budget for r in leaf_budgets(frame, 100.0, ("domain", "lang"), weights).collect()}
    assert found == {("short", "en"): 2.0, ("article", "en"): pytest.approx(98.0)}


def test_unnamed_values_share_their_weight(spark):
    leaves = [("en", 1000.0), ("zh", 1000.0), ("ja", 1000.0), ("unknown", 4.0)]
    frame = spark.createDataFrame(leaves, "lang string, capacity double")
    found = {r.lang: r.budget for r in leaf_budgets(frame, 100.0, ("lang",), {"lang": {"en": 0.7, "*": 0.3}}).collect()}
    rate = 96 / 0.9  # unknown is used up, the others share the rest by weight
    assert found == {"en": pytest.approx(0.7 * rate), "zh": pytest.approx(0.1 * rate), "ja": pytest.approx(0.1 * rate), "unknown": 4.0}


def test_documents_of_any_language_are_mixed(spark):
    rows = [(i, "article", (None, "zh", "en", "de")[i % 4], "s", 300) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n_tokens int")
    mixed = mix_to_weights(docs, epochs=1).collect()
    assert {r.lang for r in mixed} == {None, "zh", "en", "de"}
    assert 300 <= len(mixed) <= 304  # 75% of all tokens


def test_mixture_of_documents(spark, odd_root):
    rows = document_mixture(spark, odd_root).collect()
    assert rows and min(r.n_tokens for r in rows) > 0 and {r.epoch for r in rows} <= {1, 2, 3, 4}
