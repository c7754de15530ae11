"""Token counts with a lasting cache of texts that were counted before.

The cache is a Parquet table: the digest of a text, the digest of the tokenizer file, and
the count. Texts are looked up by digest, each distinct text that is missing is encoded
once, however many documents hold it, and its count is appended for later runs. Each run
writes a folder of its own, so that runs at the same time don't disturb each other.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import documents
from tidewater.llm.vocabulary import file_content, token_counter, tokenizer_path
from tidewater.session import lasting_path

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"
TOKEN_LIMIT = 512


def _count(batches: Iterator[pa.RecordBatch], vocabulary, version: str) -> Iterator[pa.RecordBatch]:
    count = token_counter(vocabulary.value)
    for batch in batches:
        n = [count(text.as_py()) for text in batch.column("text")]
        yield pa.record_batch({"digest": batch.column("digest"), "tokenizer": pa.array([version] * len(n), pa.string()),
                               "n_tokens": pa.array(n, pa.int64())})


def _cached(spark: SparkSession, path: str, version: str) -> DataFrame:
    """Digest and count of every text the cache holds for this tokenizer."""
    try:
        table = spark.read.schema(CACHE_SCHEMA).option("recursiveFileLookup", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], CACHE_SCHEMA)
    return table.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``token_limit`` tokens) for each input row.

    docs has doc_id and text; null counts as the empty text, which has no tokens. ``tokenizer`` is
    the path of a vocabulary file, ``cache`` a folder that all executors reach; runs may share it.
    No begin, end or other special token is added. Other columns are ignored.
    """
    spark = docs.sparkSession
    content = file_content(tokenizer)
    version = hashlib.sha256(content).hexdigest()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.sha2("text", 256))
    missing = texts.select("digest", "text").join(_cached(spark, cache, version), "digest", "left_anti").dropDuplicates(["digest"])
    count = partial(_count, vocabulary=spark.sparkContext.broadcast(content), version=version)
    missing.mapInArrow(count, CACHE_SCHEMA).write.parquet(f"{cache}/run={uuid.uuid4().hex}")
    return (texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
            .join(_cached(spark, cache, version), "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with a cache in the shared checkpoint folder that later runs use again."""
    return count_tokens(documents(spark, root, "doc_id", "text"), tokenizer_path(), lasting_path(spark, "token-counts"))
