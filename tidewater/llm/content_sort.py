"""Exact duplicates found by sorting a corpus by content.

Sampled splitters cut the order of (first characters, digest, doc_id) into ranges of
about equal size, each range is sorted on its own, and neighbours are compared in full.
As doc_id is part of the order, a text that a third of all rows share is spread over many
ranges; groups that continue in the next range are joined by their texts afterwards, of
which each range has two at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import ascii_lower, bound, documents, stored

RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 32
_HEAD = 16


def _place(text: Column, doc_id: Column) -> Column:
    """A string that sorts by the text's beginning, then its digest, then doc_id (null first)."""
    ordered_id = F.lpad(F.hex(doc_id.cast("long").bitwiseXOR(F.lit(-2**63))), 16, "0")
    return F.concat(F.rpad(F.substring(text, 1, _HEAD), _HEAD, "\0"), F.sha2(text, 256), F.coalesce(ordered_id, F.lit("")))


def _splitters(places: DataFrame, ranges: int) -> list[str]:
    """Range borders from a sample whose size depends on the number of ranges alone."""
    rows = places.count()
    wanted = ranges * SAMPLES_PER_RANGE
    sample = sorted(r[0] for r in places.sample(min(1.0, wanted / max(rows, 1)), seed=1).collect())
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


def _range_of(place: Column, splitters: list[str]) -> Column:
    """How many splitters are not above place; found in two steps, so that it stays cheap for many ranges."""
    if not splitters:
        return F.lit(0)
    width = max(1, int(len(splitters) ** 0.5))
    groups = [splitters[i:i + width] for i in range(0, len(splitters), width)]
    firsts = F.array(*[F.lit(g[0]) for g in groups])
    inner = F.array(*[F.array(*[F.lit(s) for s in g]) for g in groups])
    below = lambda borders, p: F.size(F.filter(borders, lambda s: s <= p))
    return bound(place, lambda p: bound(below(firsts, p), lambda i: F.when(i == 0, 0).otherwise(
        (i - 1) * width + below(F.get(inner, i - 1), p))))


def exact_duplicates(docs: DataFrame, with_rows: bool = False) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    Texts are equal if they are identical after lower-casing A to Z; null counts as the empty text.
    keep_id is the largest doc_id of the group, and exactly one of its rows has kept = true, also
    where rows repeat that doc_id. ``with_rows`` adds the input row as the struct ``row``.
    docs has doc_id (a whole number) and text; any other columns only travel in ``row``.
    """
    spark = docs.sparkSession
    text = ascii_lower(F.coalesce("text", F.lit("")))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text") if with_rows else docs.select("doc_id", "text")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions")) * RANGES_PER_PARTITION
    splitters = _splitters(docs.select(_place(text, F.col("doc_id")).alias("place")), ranges)
    placed = rows.withColumn("place", _place(text, F.col("doc_id"))).withColumn("range", _range_of(F.col("place"), splitters))

    in_order = Window.partitionBy("range").orderBy("place")
    compared = (placed.withColumn("text", text)
                .withColumn("before", F.lag("text").over(in_order))
                .withColumn("ends", F.lead(F.lit(1)).over(in_order).isNull()))
    begins = F.col("before").isNull() | (F.col("text") != F.col("before"))
    at_border = F.when(F.col("before").isNull() | F.col("ends"), F.col("text"))
    numbered = (compared.withColumn("begins", begins.cast("int")).withColumn("border_text", at_border)
                .withColumn("text_sha256", F.substring("place", _HEAD + 1, 64)).drop("text", "before", "ends")
                .withColumn("group", F.sum("begins").over(in_order)).drop("begins"))
    group = Window.partitionBy("range", "group")
    grouped = stored(numbered.withColumn("n", F.count("*").over(group)).withColumn("top", F.max("doc_id").over(group))
                     .withColumn("from_last", F.row_number().over(group.orderBy(F.desc("place")))).drop("place"))

    borders = grouped.where("border_text is not null").groupBy("range", "group").agg(
        F.first("border_text").alias("border_text"), F.first("n").alias("n"), F.first("top").alias("top"))
    joined = borders.groupBy("border_text").agg(
        F.sum("n").alias("all_n"), F.max(F.struct("top", "range")).alias("last"), F.collect_list(F.struct("range", "group")).alias("parts"))
    parts = joined.select(F.explode("parts").alias("part"), "all_n", "last").select("part.*", "all_n", "last")
    whole = grouped.join(F.broadcast(parts), ["range", "group"], "left")  # two rows a range at most
    is_last_part = F.col("last").isNull() | (F.col("last.range") == F.col("range"))
    return whole.select(
        "doc_id", F.when(F.col("last").isNull(), F.col("top")).otherwise(F.col("last.top")).alias("keep_id"),
        F.coalesce("all_n", "n").alias("group_size"), ((F.col("from_last") == 1) & is_last_part).alias("kept"),
        "text_sha256", *(["row"] if with_rows else []))


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which of the documents with an equal text stays."""
    return exact_duplicates(documents(spark, root, "doc_id", "text"))
