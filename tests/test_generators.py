"""Generated graphs have their closed-form sizes and degrees."""

from pyspark.sql import functions as F

from tidewater.operators import generators as gen


def _degrees(edges):
    return {r[0]: r[1] for r in edges.groupBy("src").count().collect()}


def test_sizes(spark):
    assert gen.complete_graph(spark, 6).count() == 30
    assert gen.path_graph(spark, 5).count() == 8
    assert gen.cycle_graph(spark, 5).count() == 10
    assert gen.star_graph(spark, 5).count() == 8
    assert set(_degrees(gen.star_graph(spark, 5)).values()) == {4, 1}
    assert gen.hypercube_graph(spark, 4).count() == 16 * 4
    assert set(_degrees(gen.hypercube_graph(spark, 4)).values()) == {4}


def test_grid(spark):
    open_grid = gen.grid_graph(spark, [(3, False), (4, False)])
    assert open_grid.count() == 2 * (2 * 4 + 3 * 3)
    torus = gen.grid_graph(spark, [(3, True), (4, True)])
    assert set(_degrees(torus).values()) == {4}
    assert torus.distinct().count() == torus.count()


def test_rmat(spark):
    edges = gen.rmat_graph(spark, 8, 4)
    assert edges.count() == 4 * 256
    assert edges.agg(F.max("src"), F.max("dst")).first()[0] < 256
    assert edges.collect() == gen.rmat_graph(spark, 8, 4).collect()
