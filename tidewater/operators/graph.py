"""Graph operators over two DataFrames: vertices ``(id, ...)`` and edges ``(src, dst[, weight])``.

Iterative algorithms run a driver-side loop in which every step is a
distributed DataFrame job; only loop counters and scalars (norms, sums,
"anything changed?") reach the driver. State is cut from its lineage each
step with a reliable ``checkpoint`` into the shared checkpoint folder, so a
lost executor recomputes at most one step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir

MAX_DOUBLE = 1.7976931348623157e308
MERGE_EVERY = 8


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it with a cut lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# --------------------------------------------------------------------------- structure

def known_pairs(links: DataFrame, vertex_ids: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct ``(src, dst)`` pairs whose ends are both vertices.

    Copies are combined before the semi-joins; Spark's adaptive skew handling
    splits a hub's share of the join.
    """
    ids = vertex_ids.select(F.col("id"))
    pairs = links.select("src", "dst", *(extra or []))
    if not extra:
        pairs = pairs.distinct()
    pairs = pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    return pairs.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst", *(extra or []))


def undirected(pairs: DataFrame) -> DataFrame:
    """Symmetric neighbour relation ``(a, b)``: both directions, no self loops, distinct."""
    p = pairs.where(F.col("src") != F.col("dst"))
    both = p.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        p.select(F.col("dst").alias("a"), F.col("src").alias("b")))
    return both.distinct()


def canonical_edges(pairs: DataFrame) -> DataFrame:
    """Undirected edges once each as ``(a, b)`` with ``a < b``."""
    p = pairs.where(F.col("src") != F.col("dst"))
    return p.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def degrees(neighbours: DataFrame) -> DataFrame:
    """``(id, degree)`` from a symmetric neighbour relation."""
    return neighbours.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def triangles(edges: DataFrame) -> DataFrame:
    """Every triangle once as ``(a, b, c)`` with ``a < b < c``.

    Edges are oriented from the endpoint of lower (degree, id) to the higher
    one; each triangle is then found exactly once from its lowest vertex, and
    no vertex has more than about sqrt(2m) out-neighbours, so the wedge join
    stays balanced even around hubs.
    """
    nb = undirected(edges.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    deg = degrees(nb)
    e = (edges.join(deg.select(F.col("id").alias("a"), F.col("degree").alias("da")), "a")
              .join(deg.select(F.col("id").alias("b"), F.col("degree").alias("db")), "b"))
    low_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = e.select(F.when(low_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                        F.when(low_first, F.col("b")).otherwise(F.col("a")).alias("v"))
    x = oriented.select("u", F.col("v").alias("v1"))
    y = oriented.select("u", F.col("v").alias("v2"))
    wedges = x.join(y, "u").where(F.col("v1") < F.col("v2"))
    closed = wedges.join(edges, (F.col("v1") == F.col("a")) & (F.col("v2") == F.col("b")), "left_semi")
    s = F.array_sort(F.array("u", "v1", "v2"))
    return closed.select(s[0].alias("a"), s[1].alias("b"), s[2].alias("c"))


# --------------------------------------------------------------------------- iterative algorithms

def connected_components(vertex_ids: DataFrame, neighbours: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id reachable ignoring direction.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): every
    vertex hands its larger, then its smaller neighbours over to its least one. The
    edges turn into one star per component after a number of rounds that grows with
    the logarithm of the component's size, not with its diameter. ``neighbours``
    holds each edge ``(a, b)`` in one or both directions.
    """
    edges = materialize(neighbours.where(F.col("a") != F.col("b"))
                                  .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
            edges.select(F.col("low").alias("u"), F.col("high").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        root = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(root, "high").select(F.when(F.col("low") == F.col("m"), F.col("high")).otherwise(F.col("low")).alias("high"),
                                                F.col("m").alias("low"))
        edges = materialize(small.distinct())
    return (vertex_ids.select("id").join(edges.withColumnRenamed("high", "id"), "id", "left")
                      .select("id", F.coalesce("low", "id").alias("component")))


def shortest_paths(vertex_ids: DataFrame, weighted: DataFrame, source: int,
                   seed: DataFrame | None = None) -> DataFrame:
    """``(id, distance)`` of least total weight from ``source`` (Bellman-Ford on a frontier).

    Only vertices whose distance improved in a round relax their out-edges in
    the next. ``seed`` may hold known upper bounds ``(id, distance)`` (all
    exact except where a later round improves them) to resume from.
    Unreachable vertices get the largest double.
    """
    start = seed if seed is not None else vertex_ids.sparkSession.createDataFrame(
        [(int(source), 0.0)], "id long, distance double")
    dist = materialize(start)
    frontier = dist
    while True:
        cand = (frontier.join(weighted.withColumnRenamed("src", "id"), "id")
                        .groupBy(F.col("dst").alias("id")).agg(F.min(F.col("distance") + F.col("weight")).alias("_d")))
        better = (cand.join(dist, "id", "left")
                      .where(F.col("distance").isNull() | (F.col("_d") < F.col("distance")))
                      .select("id", F.col("_d").alias("distance")))
        better = materialize(better)
        if better.limit(1).count() == 0:
            break
        dist = materialize(dist.join(better.withColumnRenamed("distance", "_n"), "id", "full")
                               .select("id", F.coalesce("_n", "distance").alias("distance")))
        frontier = better
    return (vertex_ids.select("id").join(dist, "id", "left")
                      .select("id", F.coalesce("distance", F.lit(MAX_DOUBLE)).alias("distance")))


def reachable(start: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices ``(id)`` reachable from the ids in ``start`` over directed ``edges``."""
    seen = materialize(start.select("id").distinct())
    frontier = seen
    added = 0
    while True:
        nxt = (frontier.join(edges.withColumnRenamed("src", "id"), "id")
                       .select(F.col("dst").alias("id")).distinct().join(seen, "id", "left_anti"))
        nxt = materialize(nxt)
        if nxt.limit(1).count() == 0:
            break
        seen = seen.unionByName(nxt)
        added += 1
        if added % MERGE_EVERY == 0:  # else each round plans, and keeps track of, the tasks of all rounds before it
            seen = materialize(seen.repartition("id"))
        frontier = nxt
    return seen


def transitive_closure(pairs: DataFrame) -> DataFrame:
    """All ``(src, dst)`` joined by a directed path of one or more pairs; a round writes only its new ones."""
    edges = materialize(pairs.select("src", "dst").distinct())
    closure = edges
    delta = edges
    while True:
        step = (delta.select("src", F.col("dst").alias("mid"))
                     .join(edges.select(F.col("src").alias("mid"), F.col("dst").alias("far")), "mid")
                     .select("src", F.col("far").alias("dst")).distinct()
                     .join(closure, ["src", "dst"], "left_anti"))
        step = materialize(step)
        if step.limit(1).count() == 0:
            break
        closure = closure.unionByName(step)
        delta = step
    return closure


def pagerank(vertex_ids: DataFrame, pairs: DataFrame, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """``(id, rank)`` after ``iterations`` steps; dangling mass is spread over all vertices."""
    n = vertex_ids.count()
    outdeg = pairs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("_out"))
    ranks = materialize(vertex_ids.select("id", F.lit(1.0 / n).alias("rank")).join(outdeg, "id", "left"))
    for _ in range(iterations):
        dangling = ranks.where(F.col("_out").isNull()).agg(F.sum("rank")).first()[0] or 0.0
        contrib = (pairs.join(ranks.select(F.col("id").alias("src"), (F.col("rank") / F.col("_out")).alias("_c")), "src")
                        .groupBy(F.col("dst").alias("id")).agg(F.sum("_c").alias("_in")))
        ranks = materialize(ranks.join(contrib, "id", "left").select(
            "id", (damping * (F.coalesce("_in", F.lit(0.0)) + dangling / n) + (1 - damping) / n).alias("rank"), "_out"))
    return ranks.select("id", "rank")


def hits(vertex_ids: DataFrame, pairs: DataFrame, iterations: int = 10) -> DataFrame:
    """``(id, hub, authority)`` after ``iterations`` rounds, each vector scaled to length 1."""
    scores = materialize(vertex_ids.select("id", F.lit(1.0).alias("hub"), F.lit(1.0).alias("authority")))
    for _ in range(iterations):
        auth = (pairs.join(scores.select(F.col("id").alias("src"), "hub"), "src")
                     .groupBy(F.col("dst").alias("id")).agg(F.sum("hub").alias("_a")))
        step = scores.select("id").join(auth, "id", "left").select("id", F.coalesce("_a", F.lit(0.0)).alias("authority"))
        hub = (pairs.join(step.select(F.col("id").alias("dst"), "authority"), "dst")
                    .groupBy(F.col("src").alias("id")).agg(F.sum("authority").alias("_h")))
        step = step.join(hub, "id", "left").select("id", F.coalesce("_h", F.lit(0.0)).alias("hub"), "authority")
        step = materialize(step)
        norms = step.agg(F.sqrt(F.sum(F.col("hub") ** 2)), F.sqrt(F.sum(F.col("authority") ** 2))).first()
        hn, an = (norms[0] or 0.0), (norms[1] or 0.0)
        scores = materialize(step.select(
            "id", (F.col("hub") / hn if hn > 0 else F.col("hub")).alias("hub"),
            (F.col("authority") / an if an > 0 else F.col("authority")).alias("authority")))
    return scores


def label_propagation(labels: DataFrame, pairs: DataFrame, iterations: int = 10,
                      weight_col: str | None = None, prefer_highest: bool = True) -> DataFrame:
    """``(id, label)``: each vertex takes the label most frequent (or heaviest) among the
    sources of its incoming pairs; ties to the highest (or lowest) label. Vertices
    without incoming pairs keep theirs. Stops early when nothing changes."""
    w = F.col(weight_col) if weight_col else F.lit(1)
    tie = F.col("label") if prefer_highest else -F.col("label")

    def heaviest(current: DataFrame) -> DataFrame:
        votes = (pairs.join(current.select(F.col("id").alias("src"), "label"), "src")
                      .groupBy(F.col("dst").alias("id"), "label").agg(F.sum(w).alias("_votes")))
        return votes.groupBy("id").agg(F.max_by("label", F.struct("_votes", tie)).alias("best"))

    return adopt_labels(labels, heaviest, iterations)


def adopt_labels(labels: DataFrame, choose: Callable[[DataFrame], DataFrame], iterations: int) -> DataFrame:
    """``(id, label)`` after rounds in which each vertex takes the label ``choose`` gives it, as ``(id, best)``, from all current ones.

    Vertices that are given none keep theirs. Stops early when nothing changes."""
    current = materialize(labels.select("id", "label"))
    for _ in range(iterations):
        new = current.join(choose(current), "id", "left").select(
            "id", F.coalesce("best", "label").alias("label"),
            (F.col("best").isNotNull() & (F.col("best") != F.col("label"))).alias("_changed"))
        new = materialize(new)
        changed = new.where(F.col("_changed")).limit(1).count() > 0
        current = new.drop("_changed")
        if not changed:
            break
    return current


def community_detection(labels: DataFrame, weighted_neighbours: DataFrame, iterations: int = 10,
                        delta: float = 0.5) -> DataFrame:
    """Scored label propagation with hop attenuation (Leung et al., 2009).

    Every vertex holds ``(label, score)``, starting at score 1. Each round it
    receives ``score * weight`` per label from its neighbours, adopts the label
    with the largest total (ties to the smaller label), and takes the highest
    score received with that label, less ``delta`` when the label changed.
    """
    state = materialize(labels.select("id", "label", F.lit(1.0).alias("score")))
    for _ in range(iterations):
        msgs = (weighted_neighbours.join(state.select(F.col("id").alias("a"), "label", "score"), "a")
                                   .groupBy(F.col("b").alias("id"), "label")
                                   .agg(F.sum(F.col("score") * F.col("weight")).alias("_total"),
                                        F.max("score").alias("_top")))
        best = msgs.groupBy("id").agg(F.max_by(F.struct("label", "_top"), F.struct("_total", -F.col("label"))).alias("_b"))
        state = materialize(state.join(best, "id", "left").select(
            "id", F.coalesce(F.col("_b.label"), F.col("label")).alias("label"),
            F.when(F.col("_b").isNull(), F.col("score"))
             .when(F.col("_b.label") == F.col("label"), F.col("_b._top"))
             .otherwise(F.col("_b._top") - delta).alias("score")))
    return state
