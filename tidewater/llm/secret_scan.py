"""Secrets in texts: all rules are searched in one pass by a common automaton.

Each rule has a short trigger that every match contains. The triggers of all rules form one
deterministic automaton (see ``automaton``), which reads each byte once. In the few texts
where a trigger fires, the rule's full expression gives the exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.automaton import Automaton, compile_patterns
from tidewater.llm.shared import documents
from tidewater.llm.wordhash import text_blocks


@dataclass(frozen=True)
class SecretRule:
    """What to look for: ``group`` of a match of ``pattern`` must have ``least`` characters; others are dropped."""

    kind: str
    trigger: str
    pattern: str
    group: int = 0
    least: int = 1


def _any_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


_KEYWORDS = "|".join(map(_any_case, ("password", "passwd", "secret", "token", "api_?key")))

RULES = (
    SecretRule("assign", rf"({_KEYWORDS})[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=\-]",
               rf"({_KEYWORDS})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    SecretRule("access", "AKIA[A-Z0-9]{8}", "AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", "[0-9a-f]{16}", "[0-9a-f]+", 0, 16),
    SecretRule("private_key", "-----BEGIN ", r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_\-]+\.eyJ", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def _scan(batches: Iterator[pa.RecordBatch], rules: Sequence[SecretRule], automaton: Automaton) -> Iterator[pa.RecordBatch]:
    patterns = [re.compile(rule.pattern) for rule in rules]
    for batch in batches:
        texts, found = batch.column(1), [[] for _ in range(batch.num_rows)]
        for block in text_blocks(texts):
            at, mask = automaton.hits(block.data, block.text_offsets[:-1])
            row = np.searchsorted(block.text_offsets, at, side="right") - 1
            fired = np.zeros(len(block.text_offsets) - 1, dtype=np.int64)
            np.bitwise_or.at(fired, row, mask)
            for i in np.flatnonzero(fired):
                text = texts[block.first_row + int(i)].as_py()
                spans = [(m.start(), r, m.end()) for r, rule in enumerate(rules) if fired[i] >> r & 1
                         for m in patterns[r].finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]
                found[block.first_row + int(i)] = [{"kind": rules[r].kind, "start": s, "end": e} for s, r, e in sorted(spans)]
        yield pa.record_batch({"doc_id": batch.column(0), "secrets": pa.array(found, pa.list_(_SPAN))})


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """doc_id and secrets for each row of docs (doc_id and text); null counts as the empty text.

    secrets holds kind, start and end (code points, end exclusive) by start, then in the order of the
    rules. Spans of one kind don't overlap, those of different kinds may. Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, rules=tuple(rules), automaton=compile_patterns([rule.trigger for rule in rules])),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets array<struct<kind string, start int, end int>>")


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    found = find_secrets(documents(spark, root, "doc_id", "text"))
    secrets = F.col("secrets")
    kinds = F.transform(secrets, lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter(secrets, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(secrets).alias("spans"))
