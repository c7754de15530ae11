"""Chunked keyed scans against a plain per-key pass in pandas, with one key
holding most rows, ties broken by a unique id, and null values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators.scan import chunk, dense_sequence, fill, neighbour, running_aggregate


def _frame(spark, n=3000, seed=7):
    rng = np.random.default_rng(seed)
    key = np.where(rng.random(n) < 0.6, 0, rng.integers(1, 30, n))  # key 0 is hot
    t = rng.integers(0, 500, n)
    v = rng.integers(-50, 100, n).astype(float)
    v[rng.random(n) < 0.1] = np.nan
    pdf = pd.DataFrame({"k": key.astype("int64"), "t": t.astype("int64"), "id": np.arange(n, dtype="int64"), "v": v})
    df = spark.createDataFrame(pdf).withColumn("v", F.when(F.isnan("v"), None).otherwise(F.col("v")))
    return df, pdf.sort_values(["k", "t", "id"]).reset_index(drop=True)


def _collect(df, cols):
    return df.toPandas().sort_values("id").set_index("id")[cols]


@pytest.mark.parametrize("chunks", [40, 300, 10**9])
def test_running_aggregate(spark, chunks):
    df, pdf = _frame(spark)
    out = _collect(running_aggregate(df, ["k"], ["t", "id"], {
        "s": ("sum", F.col("v")), "m": ("max", F.col("v")), "n": ("sum", F.lit(1))}, chunk_rows=chunks),
        ["s", "m", "n"])
    g = pdf.groupby("k")
    # SQL running sums skip nulls and stay null until the first value
    exp_s = g["v"].transform(lambda x: x.fillna(0).cumsum().where(x.notna().cumsum() > 0))
    exp_m = g["v"].transform(lambda x: x.cummax().ffill())
    exp = pdf.assign(s=exp_s, m=exp_m, n=g.cumcount() + 1).set_index("id").sort_index()
    np.testing.assert_allclose(out["m"].astype(float), exp["m"].astype(float), equal_nan=True)
    np.testing.assert_allclose(out["s"].astype(float), exp["s"].astype(float), equal_nan=True)
    np.testing.assert_allclose(out["n"], exp["n"])


def test_running_aggregate_exclusive(spark):
    df, pdf = _frame(spark)
    out = _collect(running_aggregate(df, [], ["t", "id"], {"m": ("max", F.col("t"))}, chunk_rows=70,
                                     inclusive=False), ["m"])
    glob = pdf.sort_values(["t", "id"])
    exp = glob.assign(m=glob["t"].cummax().shift(1)).set_index("id").sort_index()["m"]
    np.testing.assert_allclose(out["m"].astype(float), exp.astype(float), equal_nan=True)


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbour(spark, direction):
    df, pdf = _frame(spark)
    out = _collect(neighbour(df, ["k"], ["t", "id"], ["id"], direction, prefix="n_", chunk_rows=90), ["n_id"])
    shift = 1 if direction == "previous" else -1
    exp = pdf.assign(n_id=pdf.groupby("k")["id"].shift(shift)).set_index("id").sort_index()["n_id"]
    np.testing.assert_allclose(out["n_id"].astype(float), exp.astype(float), equal_nan=True)


@pytest.mark.parametrize("direction", ["forward", "backward"])
def test_fill(spark, direction):
    df, pdf = _frame(spark)
    out = _collect(fill(df, ["k"], ["t", "id"], {"f": F.col("v")}, direction, chunk_rows=110), ["f"])
    g = pdf.groupby("k")["v"]
    filled = g.ffill() if direction == "forward" else g.bfill()
    exp = pdf.assign(f=filled).set_index("id").sort_index()["f"]
    np.testing.assert_allclose(out["f"].astype(float), exp.astype(float), equal_nan=True)


def test_dense_sequence(spark):
    df, pdf = _frame(spark)
    out = _collect(dense_sequence(df, ["t", "id"], chunk_rows=60), ["seq"])
    glob = pdf.sort_values(["t", "id"]).reset_index(drop=True)
    exp = glob.assign(seq=np.arange(len(glob))).set_index("id").sort_index()["seq"]
    assert (out["seq"].values == exp.values).all()


def test_hot_null_key_keeps_its_carry(spark):
    rows = spark.range(600).select(F.when(F.col("id") % 3 == 0, F.col("id") % 7).alias("k"), F.col("id").alias("t"), "id")
    cut = running_aggregate(rows, ["k"], ["t"], {"n": ("sum", F.lit(1))}, chunk_rows=50)
    whole = running_aggregate(rows, ["k"], ["t"], {"n": ("sum", F.lit(1))}, chunk_rows=10**9)
    assert (_collect(cut, ["n"])["n"] == _collect(whole, ["n"])["n"]).all()
    assert cut.where("k is null").agg(F.max("n")).first()[0] == 400


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_one_far_off_value_does_not_fill_a_chunk(spark, keys):
    rows = spark.range(2000).select(F.lit("hot").alias("k"), F.when(F.col("id") == 7, 1e15).otherwise(F.col("id") * 0.001).alias("t"), "id")
    sizes = [r["count"] for r in chunk(rows, keys, ["t"], 100).df.groupBy("_chunk").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 100 and len(sizes) <= 41


def test_backward_fill_reads_each_row_once(spark):
    df, _ = _frame(spark, 100)
    plan = fill(df, ["k"], ["t", "id"], {"f": F.col("v")}, "backward")._jdf.queryExecution().toString()
    assert "Window" in plan and "unboundedfollowing" not in plan.lower()
