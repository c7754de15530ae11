"""Text jobs: word counts over documents and conversation transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import word_tokens
from tidewater.sources.tables import read_table


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all document texts (whole texts, every copy)."""
    docs = read_table(spark, root, "documents", ["text"]).where(F.col("text").isNotNull())
    words = docs.select(F.explode(word_tokens("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(lower(text), '[^a-z0-9_]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY 1
"""


def conversation_transcript(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation's turns as one ``role: text`` transcript in turn order."""
    conv = read_table(spark, root, "conversations", ["conv_id", "turn", "role", "text"]).where(
        F.col("text").isNotNull())
    line = F.struct("turn", "role", "text")
    out = conv.groupBy("conv_id").agg(F.array_sort(F.collect_list(line)).alias("_turns"),
                                      F.count(F.lit(1)).alias("n_turns"))
    text = F.transform("_turns", lambda x: F.concat(F.coalesce(x["role"], F.lit("")), F.lit(": "), x["text"]))
    return out.select("conv_id", F.array_join(text, "\n").alias("transcript"), "n_turns")


CONVERSATION_TRANSCRIPT_SQL = """
SELECT conv_id, string_agg(coalesce(role, '') || ': ' || text, chr(10)
         ORDER BY turn NULLS FIRST, role NULLS FIRST, text COLLATE "binary") AS transcript, COUNT(*) AS n_turns
FROM conversations WHERE text IS NOT NULL GROUP BY 1
"""
