"""Reachability over a long chain, which takes a round for each node."""

from tidewater.operators.graph import reachable


def test_rounds_do_not_pile_up_in_the_plan(spark):
    edges = spark.range(20).selectExpr("id src", "id + 1 dst")
    seen = reachable(spark.range(1), edges)
    assert sorted(r.id for r in seen.collect()) == list(range(21))
    assert 1 <= seen._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") <= 8
