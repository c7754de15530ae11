"""The corpus pipeline: from raw documents to a deduplicated, balanced, tokenised training set.

``STAGES`` lists the stages in order. Each takes (spark, docs, sf_dir) and returns the table
that the next one reads as docs; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.chunked_bpe import encode_texts
from tidewater.llm.content_sort import exact_duplicates
from tidewater.llm.near_duplicates import near_duplicate_classes
from tidewater.llm.quality_votes import good_documents
from tidewater.llm.shared import leave_out, stored
from tidewater.llm.source_mixing import length_domain, mix_to_weights, word_count
from tidewater.llm.vocabulary import tokenizer_path
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules' weighed votes call good. Null and empty texts go; of repeated rows all stay or none."""
    return good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest doc_id. Null counts as the empty text; of repeated rows one stays."""
    return exact_duplicates(docs, with_rows=True).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest doc_id.

    doc_id is unique here except where different texts share one; those stay together.
    """
    classes = near_duplicate_classes(docs)
    dropped = classes.groupBy("doc_id").agg(F.max("class_id").alias("class_id")).where("class_id != doc_id").select("doc_id")
    return leave_out(docs, stored(dropped))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen to meet the target weights, each read once at most.

    The domain is the length class of the text. A column of docs that is called ``domain`` or ``n_tokens`` plays no part and stays as it is.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "lang", "source", word_count(F.col("text")).alias("n_tokens"))
    return mix_to_weights(rows.withColumn("domain", length_domain(F.col("n_tokens"))), epochs=1).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, ids (unsigned 32-bit numbers, lowest byte first).

    A null or empty text has no ids; repeated rows give repeated results.
    """
    return encode_texts(docs, tokenizer_path())


STAGES = [
    ("keep_good", keep_good),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
