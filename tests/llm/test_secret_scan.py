"""All credentials here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from tidewater.llm.automaton import compile_patterns
from tidewater.llm.secret_scan import RULES, document_secrets, find_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


def expected_spans(text):
    text = text or ""
    spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [x for *_, x in sorted(spans)]


def made_up_texts():
    pick = random.Random(9)
    pieces = ["password", "PassWd", "secret", "tokens", "api_key", "apikey", "\"", "'", " ", "  ", ":", "=", "abcdef0123456789", "AKIA", "AKIAIOSFODNN7EXAMPL",
              "x1y2", "é", "\n", "Zq/9+", "deadbeef", "=token=", "the "]
    return [None, "", "-----BEGIN RSA PRIVATE KEY-----", "é" * 50 + "secret = abcdefghijklmnop"] + [
        "".join(pick.choices(pieces, k=pick.randrange(40))) for _ in range(2500)] + ["word " * 30000 + "token: \"abcdef_ghijkl.mn\""]


@pytest.mark.parametrize("patterns", [["ab+c", "(a|b){3}", "x?y*z", "c"], [rule.trigger for rule in RULES]])
def test_automaton_finds_ends_of_matches(patterns):
    pick = random.Random(1)
    letters = "abcxyz" if patterns[0] == "ab+c" else "toke:= \"'AKI0a9f-BEGN "
    texts = ["".join(pick.choices(letters, k=pick.randrange(60))) for _ in range(400)]
    borders = np.cumsum([0] + [len(t) for t in texts])
    at, mask = compile_patterns(patterns).hits(np.frombuffer("".join(texts).encode(), dtype=np.uint8), borders[:-1])
    found = dict(zip(at.tolist(), mask.tolist()))
    for text, border in zip(texts, borders):
        for end in range(len(text)):
            expected = sum(1 << i for i, p in enumerate(patterns) if re.search(f"(?:{p})$", text[:end + 1]))
            assert found.get(border + end, 0) == expected


def test_spans_equal_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    for row in find_secrets(docs).collect():
        assert [f"{s.kind}:{s.start}:{s.end}" for s in row.secrets if s.kind in ("assign", "access", "hex")] == expected_spans(texts[row.doc_id])
    assert find_secrets(docs.limit(0)).count() == 0
    assert [s.kind for s in find_secrets(docs.where("doc_id = 2")).first().secrets] == ["private_key"]


def test_documents_table(spark, odd_root):
    rows = spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()
    expected = [(i, hashlib.sha256(",".join(expected_spans(t)).encode()).hexdigest()) for i, t in rows]
    found = document_secrets(spark, odd_root).collect()
    assert sorted(((r.doc_id, r.base_sha256) for r in found), key=repr) == sorted(expected, key=repr)
    assert sum(r.n_assign + r.n_hex for r in found) > 0
