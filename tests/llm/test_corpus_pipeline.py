import struct

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, mix_sources
from tidewater.llm.vocabulary import tokenizer_path


def test_mixing_leaves_columns_of_its_own_names_alone(spark):
    rows = [(i, ("en", "de", None, "xx")[i % 4], f"s{i % 3}", f"some words of text {i}", f"domain {i}", None, i * 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, domain string, n_tokens string, row int")
    mixed = mix_sources(spark, docs, "")
    assert mixed.schema == docs.schema
    found = list(map(tuple, mixed.collect()))
    assert len(found) == len(set(found)) and set(found) <= set(rows) and 40 <= len(found) < 80
    assert mix_sources(spark, docs.limit(0), "").count() == 0


def test_each_stage_works_on_what_the_one_before_kept(spark, odd_root, tmp_path):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in STAGES:
        before = docs
        stage(spark, docs, odd_root).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept.append(docs.count())
        if name == "encode":
            break
        assert docs.columns == columns and docs.exceptAll(before).count() == 0
        if name == "drop_exact_copies":
            lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
            assert docs.select(lower).distinct().count() == kept[-1] == before.select(F.coalesce(lower, F.lit(""))).distinct().count()
    assert kept[0] > kept[1] > kept[2] >= kept[3] > kept[4] == kept[5] > 0
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = sorted((r.doc_id, r.text) for r in before.select("doc_id", "text").collect())
    ids = sorted((r.doc_id, r.ids) for r in docs.collect())
    for (doc_id, text), (found_id, found) in zip(texts, ids, strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert doc_id == found_id and found == struct.pack(f"<{len(expected)}I", *expected)
