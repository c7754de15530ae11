"""Mixing documents to target weights over a tree of domains, languages and sources.

A token budget flows down the tree. At each node the children share it by weight. A child
that has fewer tokens than its share gives them all, and its shortage goes to its siblings;
only what all of them together lack goes back to the node's own siblings. A leaf reads its
documents epoch by epoch, each in an order of its own that a seed fixes, up to its budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import WHITE_SPACE, documents, stored

LEVELS = ("domain", "lang", "source")
UNNAMED = "*"  # the key of the weight that all values without one of their own share
WEIGHTS = {"domain": {"short": 0.2, "article": 0.5, "long": 0.3}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, UNNAMED: 0.05}}
BUDGET_SHARE = 0.75
EPOCHS = 4
_SALTS = 64


def word_count(text: Column) -> Column:
    """Words between white space; zero for null."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, f"[{WHITE_SPACE}]+"))).otherwise(0).cast("long")


def length_domain(n_tokens: Column) -> Column:
    """The domain of a document by its length: short below 200 words, long from 1,000 on, else article."""
    return F.when(n_tokens < 200, "short").when(n_tokens >= 1000, "long").otherwise("article")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    """The stated weight of a level's value, null if it has none. A level without stated weights gives all its values the same."""
    stated = weights.get(level)
    if not stated:
        return F.lit(1.0)
    value = F.lit(None).cast("double")
    for name, weight in stated.items():
        if name != UNNAMED:
            value = F.when(F.col(level) == name, float(weight)).otherwise(value)
    return value


def leaf_budgets(leaves: DataFrame, total: float, levels: Sequence[str], weights: dict[str, dict[str, float]]) -> DataFrame:
    """The tokens that each leaf gives. leaves has the levels and ``capacity``, the most a leaf can give.

    Shares follow from one sorted pass over the children of a node: with children in order of
    capacity per weight, the first ones are used up, and the rest share what remains by weight.
    Values without a stated weight share that of UNNAMED evenly within their node, and give nothing if there is none.
    What a leaf of no weight on any level holds doesn't count as capacity, so that others get its share.
    """
    for level in levels:
        leaves = leaves.where(F.coalesce(_weight(level, weights), F.lit(float(weights.get(level, {}).get(UNNAMED, 0)))) > 0)
    budgets = leaves.sparkSession.createDataFrame([(float(total),)], "budget double").select("budget")
    parents: list[str] = []
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(path[-1], weights))
        nodes = nodes.withColumn("budget", F.lit(float(total))) if not parents else nodes.join(budgets, parents)
        unnamed = F.count(F.when(F.col("weight").isNull(), 1)).over(Window.partitionBy(*parents))
        shared = F.lit(float(weights.get(path[-1], {}).get(UNNAMED, 0))) / unnamed
        usable = nodes.withColumn("weight", F.coalesce("weight", shared)).withColumn("fill", F.col("capacity") / F.col("weight"))
        by = Window.partitionBy(*parents).orderBy("fill", path[-1])
        spent = F.coalesce(F.sum("capacity").over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        sharing = F.sum("weight").over(by.rowsBetween(0, Window.unboundedFollowing))
        level = usable.withColumn("rate", (F.col("budget") - spent) / sharing).withColumn("used_up", F.col("fill") <= F.col("rate"))
        rate = F.max(F.when(~F.col("used_up"), F.col("rate"))).over(Window.partitionBy(*parents))
        budgets = level.select(*path, F.when(F.col("used_up"), F.col("capacity")).otherwise(F.col("weight") * rate).alias("budget"))
        parents = path
    return budgets


def _join_leaves(docs: DataFrame, leaves: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join documents to their leaf. Each leaf's row is repeated, so that a source of many documents is spread over tasks."""
    repeated = leaves.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salted = docs.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).cast("int"))
    return salted.join(repeated, [*key, "_salt"]).drop("_salt")


def mix_to_weights(docs: DataFrame, weights: dict[str, dict[str, float]] = WEIGHTS, levels: Sequence[str] = LEVELS,
                   budget_share: float = BUDGET_SHARE, epochs: int = EPOCHS, seed: int = 17) -> DataFrame:
    """docs with the column ``copies``: how many times the mixture reads each document.

    docs has doc_id, n_tokens and the columns of ``levels``; null in a level counts as "unknown", a
    null n_tokens as 0. The budget is ``budget_share`` of all tokens, and a leaf is read ``epochs``
    times at most. In its last epoch a leaf takes documents in seeded order until its budget is
    reached, the document that reaches it included; rows that repeat a doc_id go together.
    Values that a level with stated weights doesn't name share the weight of UNNAMED; without one they get
    no tokens, nor do documents of no tokens.
    """
    named = docs.withColumns({f"_{x}": F.coalesce(F.col(x).cast("string"), F.lit("unknown")) for x in levels})
    key = [f"_{x}" for x in levels]
    slim = stored(named.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
                               *[F.col(f"_{x}").alias(x) for x in levels]))
    sizes = slim.groupBy(*levels).agg(F.sum("n_tokens").cast("double").alias("tokens")).where("tokens > 0")
    leaves = sizes.withColumn("capacity", F.col("tokens") * epochs)
    total = (slim.agg(F.sum("n_tokens")).first()[0] or 0) * budget_share
    plan = leaf_budgets(leaves, total, levels, weights).join(sizes, list(levels))
    plan = stored(plan.withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
                  .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")))

    order = F.xxhash64(F.lit(seed), "whole", "doc_id")
    slices = F.shiftright(order, 52).cast("int")  # of equal width: the order is uniform
    partial = _join_leaves(slim, plan.where("rest >= 0.5"), levels).withColumn("order", order).withColumn("slice", slices)
    sums = partial.groupBy(*levels, "slice").agg(F.sum("n_tokens").alias("tokens"), F.first("rest").alias("rest"))
    before = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("slice")) - F.col("tokens")
    last = (sums.withColumn("before", before).where("before < rest").groupBy(*levels)
            .agg(F.max_by(F.struct("slice", "before"), "slice").alias("last")).select(*levels, "last.*"))
    inside = Window.partitionBy(*levels).orderBy("order")
    cut = (partial.join(last, [*levels, "slice"]).groupBy(*levels, "order", "before", "rest").agg(F.sum("n_tokens").alias("tokens"))
           .withColumn("so_far", F.col("before") + F.sum("tokens").over(inside) - F.col("tokens"))
           .where("so_far < rest").groupBy(*levels).agg(F.max("order").alias("cut")))
    chosen = plan.join(cut, list(levels), "left").select(*[F.col(x).alias(f"_{x}") for x in levels],
                                                          F.col("whole").alias("_whole"), F.col("cut").alias("_cut"))
    taken = F.coalesce((F.xxhash64(F.lit(seed), "_whole", "doc_id") <= F.col("_cut")).cast("int"), F.lit(0))
    return (_join_leaves(named, chosen, key).withColumn("copies", F.when(F.col("n_tokens") > 0, F.col("_whole") + taken).otherwise(0))
            .where("copies > 0").drop(*key, "_whole", "_cut"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the mixture, one row for each epoch in which a document is read."""
    docs = documents(spark, root, "doc_id", "text", "lang", "source")
    counted = docs.select("doc_id", "lang", "source", word_count(F.col("text")).alias("n_tokens"))
    mixed = mix_to_weights(counted.withColumn("domain", length_domain(F.col("n_tokens"))))
    return mixed.select("doc_id", *LEVELS, "n_tokens", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("epoch"))
