import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import vector_search
from tidewater.llm.vector_search import embedding_neighbours, nearest_vectors


def by_brute_force(rows, is_query, k):
    """Inner products of whole-number weights, with Python's own integers."""
    usable = [(i, [int(np.floor(64.0 * x)) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for query, q in usable:
        if is_query(query):
            scored = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in usable if i != query)
            out += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def made_up_rows(n=400):
    pick = random.Random(5)
    rows = [(i, [pick.choice([0.0, 0.0, 0.0, pick.uniform(-1, 1)]) for _ in range(12)]) for i in range(n)]
    rows += [(n + i, rows[20][1]) for i in range(30)]  # ties
    return rows + [(900, None), (920, [0.1, None]), (940, [float("nan")]), (960, [float("inf"), 1.0]), (980, []), (1000, [1.0]),
                   (1020, [0.5] * 40), (1040, [-200000.0] * 12), (-20, [0.25] * 12), (None, [1.0] * 12)]


@pytest.mark.parametrize("block_rows, slice_rows", [(4096, 8192), (50, 16)])
def test_equals_brute_force(spark, monkeypatch, block_rows, slice_rows):
    monkeypatch.setattr(vector_search, "LEAST_BLOCK_ROWS", block_rows)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, rank int, id string").repartition(3)
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=7, slice_rows=slice_rows).collect()
    assert sorted(map(tuple, found)) == by_brute_force(rows, lambda i: i % 20 == 0, 7)


def test_few_and_no_rows(spark):
    schema = "vec_id int, embedding array<float>"
    assert nearest_vectors(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert nearest_vectors(spark.createDataFrame([(1, [1.0])], schema), F.lit(True)).count() == 0
    two = nearest_vectors(spark.createDataFrame([(1, [1.0]), (2, [0.5])], schema), F.lit(True)).collect()
    assert sorted(map(tuple, two)) == [(1, 1, 2, 2048), (2, 1, 1, 2048)]


def test_embeddings_table(spark, odd_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_root}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, embedding_neighbours(spark, odd_root).collect())) == by_brute_force(rows, lambda i: i % 20 == 0, 20)
