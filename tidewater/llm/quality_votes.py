"""Document quality by weak supervision: rules vote, and their votes are weighed by what they prove to be worth.

Each rule calls a text good or bad, or abstains. Expectation-maximisation over the votes of
all documents estimates how often each rule is right, without any labels. A document's
quality is the probability that follows from its votes, so that one doubtful rule does not
drop a text that the better ones call good.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import WHITE_SPACE, bound, documents, stored

RUN_WORDS = 5
GOOD, ABSTAIN, BAD = 1, 0, -1


def text_measures(text: Column) -> Column:
    """A struct of what the rules look at, for one text; null has no words.

    n_words; word_chars, their characters; n_symbols, the characters # * $ % & | < >; n_lines with a
    word; n_dup_lines, those equal to an earlier line; n_repeat_words, the words in runs of five that
    the text has more than once; n_distinct_words; n_capitals, the letters A to Z.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{WHITE_SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)
    return bound(text, lambda t: bound(lines, lambda x: bound(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        (F.length(t) - F.regexp_count(t, F.lit(f"[{WHITE_SPACE}]"))).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _words_in_repeated_runs(w).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
        F.regexp_count(t, F.lit("[A-Z]")).cast("long").alias("n_capitals")))))


def _words_in_repeated_runs(words: Column) -> Column:
    """How many words lie in a run of five that occurs twice or more; words are given as hashes."""
    starts = F.when(F.size(words) >= RUN_WORDS, F.sequence(F.lit(0), F.size(words) - RUN_WORDS)).otherwise(F.array().cast("array<int>"))
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN_WORDS)]))

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        same = lambda s, x, i: F.coalesce(F.get(s, i)["run"] == x["run"], F.lit(False))
        found = bound(ordered, lambda s: F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)))
        at = F.sort_array(F.transform(found, lambda x: x["at"]))
        steps = bound(at, lambda p: F.transform(p, lambda x, i: F.least(F.lit(RUN_WORDS), F.coalesce(F.get(p, i + 1) - x, F.lit(RUN_WORDS)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))


def quality_rules(m: Column) -> dict[str, Column]:
    """The votes on a text with the measures m, by rule."""
    words = F.greatest(m["n_words"], F.lit(1))
    symbols, length = m["n_symbols"] / words, m["word_chars"] / words
    repeats, variety = m["n_repeat_words"] / words, m["n_distinct_words"] / words
    prose = (symbols <= 0.01) & (repeats <= 0.2) & (variety >= 0.3) & length.between(3, 8)
    return {
        "reads_as_prose": F.when(prose, GOOD).otherwise(ABSTAIN),
        "symbols": F.when(symbols > 0.1, BAD).otherwise(ABSTAIN),
        "word_length": F.when((length < 2) | (length > 12), BAD).otherwise(ABSTAIN),
        "repeated_lines": F.when(m["n_dup_lines"] > 0.5 * m["n_lines"], BAD).otherwise(ABSTAIN),
        "repeated_runs": F.when(repeats > 0.2, BAD).otherwise(ABSTAIN),
        "variety": F.when((variety < 0.25) & (m["n_words"] < 2000), BAD).otherwise(ABSTAIN),
        "capitals": F.when(m["n_capitals"] > 0.4 * m["word_chars"], BAD).otherwise(ABSTAIN),
    }


def quality_of(votes: Column, accuracies: dict[str, float]) -> Column:
    """The probability that a text is good, from the struct of its votes; 0.5 without any."""
    odds = F.lit(0.0)
    for rule, accuracy in accuracies.items():
        odds = odds + votes[rule] * math.log(accuracy / (1 - accuracy))
    return 1 / (1 + F.exp(-odds))


def fit_accuracies(votes: DataFrame, rounds: int = 50) -> dict[str, float]:
    """How often each rule is right when it votes, from a table with one column of votes for each rule.

    The driver only sees how often each combination of votes occurs: 3 to the number of rules at
    most. Each rule starts as right in nine of ten cases and keeps ten such cases in its count, so
    that rarely used rules, and tables without rows, give sound values. No rule counts as worse
    than a guess.
    """
    rules = votes.columns
    seen = [(tuple(r[:-1]), r[-1]) for r in votes.groupBy(*rules).count().sort(*rules).collect()]
    accuracy = dict.fromkeys(rules, 0.9)
    for _ in range(rounds):
        right, cast = dict.fromkeys(rules, 9.0), dict.fromkeys(rules, 10.0)
        for pattern, n in seen:
            odds = sum(vote * math.log(accuracy[rule] / (1 - accuracy[rule])) for rule, vote in zip(rules, pattern))
            good = 1 / (1 + math.exp(-odds))
            for rule, vote in zip(rules, pattern):
                if vote != ABSTAIN:
                    cast[rule] += n
                    right[rule] += n * (good if vote == GOOD else 1 - good)
        accuracy = {rule: min(0.99, max(0.5, right[rule] / cast[rule])) for rule in rules}
    return accuracy


def _measured(docs: DataFrame, text: Column) -> DataFrame:
    """docs with the struct ``measures``; a generated row keeps later filters from computing it again."""
    return docs.select("*", F.explode(F.array(text_measures(text))).alias("measures"))


def _votes(measures: Column) -> Column:
    return F.struct(*[vote.alias(rule) for rule, vote in quality_rules(measures).items()])


def _judged(measured: DataFrame, accuracies: dict[str, float]) -> DataFrame:
    m = F.col("measures")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    quality = quality_of(_votes(m), accuracies)
    return measured.withColumns({"base_failed": failed, "quality": quality, "kept": ~failed & (quality >= 0.5)})


def judge_quality(docs: DataFrame) -> DataFrame:
    """doc_id, the measures, base_failed, quality and kept for each row of docs (doc_id and text).

    base_failed: fewer than ten words, or over a fifth of the words in runs that the text repeats;
    such a text is never kept. Any other is if its quality is 0.5 or more. Null counts as the
    empty text. Rows are judged one by one, so repeated ones agree. Other columns are ignored.
    """
    measured = stored(_measured(docs.select("doc_id", "text"), F.col("text")).select("doc_id", "measures"))
    judged = _judged(measured, fit_accuracies(measured.select(_votes(F.col("measures")).alias("v")).select("v.*")))
    return judged.select("doc_id", "measures.*", "base_failed", "quality", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that :func:`judge_quality` keeps, with all their columns."""
    rows = _measured(docs.select(F.struct("*").alias("row")), F.col("row.text"))
    accuracies = fit_accuracies(rows.select(_votes(F.col("measures")).alias("v")).select("v.*"))
    return _judged(rows, accuracies).where("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document and the measures behind it."""
    return judge_quality(documents(spark, root, "doc_id", "text"))
