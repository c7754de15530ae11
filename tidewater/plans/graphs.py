"""Graph analytics over ``nodes`` and ``links``.

The analysed graph has the vertices of ``nodes`` and the distinct ``(src, dst)``
pairs of ``links`` whose ends are both vertices; other links are dropped.
Bag-semantics jobs (mutual and one-way links) use every link row as stored.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import graph as G
from tidewater.operators import messages as M
from tidewater.operators.products import shared_groups
from tidewater.sources.tables import read_table

_GRAPH_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM links
           WHERE src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)),
u AS (SELECT src AS a, dst AS b FROM p WHERE src <> dst UNION SELECT dst, src FROM p WHERE src <> dst)
"""


def vertices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "nodes", ["node_id"]).select(F.col("node_id").alias("id"))


def graph_pairs(spark: SparkSession, root: str) -> DataFrame:
    links = read_table(spark, root, "links", ["src", "dst"])
    return G.known_pairs(links, vertices(spark, root))


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct link pairs whose source or target is not a known node."""
    links = read_table(spark, root, "links", ["src", "dst"]).distinct()
    ids = read_table(spark, root, "nodes", ["node_id"])
    j = (links.join(ids.select(F.col("node_id").alias("src"), F.lit(True).alias("_s")), "src", "left")
              .join(ids.select(F.col("node_id").alias("dst"), F.lit(True).alias("_d")), "dst", "left"))
    missing = (F.when(F.col("_s").isNull() & F.col("_d").isNull(), "both")
                .when(F.col("_s").isNull(), "src").when(F.col("_d").isNull(), "dst"))
    return j.select("src", "dst", missing.alias("missing")).where(F.col("missing").isNotNull())


DANGLING_LINKS_SQL = """
SELECT src, dst, CASE WHEN s IS NULL AND d IS NULL THEN 'both' WHEN s IS NULL THEN 'src' ELSE 'dst' END AS missing
FROM (SELECT DISTINCT l.src, l.dst, n1.node_id AS s, n2.node_id AS d FROM links l
      LEFT JOIN nodes n1 ON l.src = n1.node_id LEFT JOIN nodes n2 ON l.dst = n2.node_id)
WHERE s IS NULL OR d IS NULL
"""


def node_degrees(spark: SparkSession, root: str) -> DataFrame:
    """In-, out- and undirected degree of every node (zero for nodes without links)."""
    p = graph_pairs(spark, root)
    out = p.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    inn = p.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    und = G.degrees(G.undirected(p))
    j = vertices(spark, root).join(out, "id", "left").join(inn, "id", "left").join(und, "id", "left")
    return j.select(F.col("id").alias("node_id"), F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("degree", F.lit(0)).alias("degree"))


NODE_DEGREES_SQL = _GRAPH_SQL + """
SELECT node_id, (SELECT COUNT(*) FROM p WHERE p.src = node_id) AS out_degree,
       (SELECT COUNT(*) FROM p WHERE p.dst = node_id) AS in_degree,
       (SELECT COUNT(*) FROM u WHERE u.a = node_id) AS degree
FROM nodes
"""


def graph_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Whole-graph sizes, self loops, largest degrees and open triplets, in one row."""
    p = graph_pairs(spark, root)
    deg = G.degrees(G.undirected(p))
    n_nodes = read_table(spark, root, "nodes", ["node_id"]).agg(F.count(F.lit(1)).alias("n_nodes"))
    edges = p.agg(F.count(F.lit(1)).alias("n_edges"),
                  F.sum(F.when(F.col("src") == F.col("dst"), 1).otherwise(0)).cast("long").alias("n_self_loops"))
    mo = p.groupBy("src").count().agg(F.max("count").alias("max_out_degree"))
    mi = p.groupBy("dst").count().agg(F.max("count").alias("max_in_degree"))
    md = deg.agg(F.max("degree").alias("max_degree"),
                 F.sum(F.col("degree") * (F.col("degree") - 1) / 2).cast("long").alias("n_triplets"))
    # Each part is a one-row aggregate; stack them as (metric, value) and pivot into one row.
    names = ["n_nodes", "n_edges", "n_self_loops", "max_out_degree", "max_in_degree", "max_degree", "n_triplets"]
    stacked = None
    for part in (n_nodes, edges, mo, mi, md):
        rows = part.select(F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value"))
                                              for c in part.columns])))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    one = stacked.groupBy().pivot("metric", names).agg(F.first("value"))
    return one.select("n_nodes", "n_edges", F.coalesce("n_self_loops", F.lit(0)).cast("long").alias("n_self_loops"),
                      "max_out_degree", "max_in_degree", "max_degree",
                      F.coalesce("n_triplets", F.lit(0)).cast("long").alias("n_triplets"))


GRAPH_METRICS_SQL = _GRAPH_SQL + """,
d AS (SELECT a, COUNT(*) AS degree FROM u GROUP BY a)
SELECT (SELECT COUNT(*) FROM nodes) AS n_nodes, (SELECT COUNT(*) FROM p) AS n_edges,
       (SELECT COUNT(*) FROM p WHERE src = dst) AS n_self_loops,
       (SELECT MAX(c) FROM (SELECT COUNT(*) AS c FROM p GROUP BY src)) AS max_out_degree,
       (SELECT MAX(c) FROM (SELECT COUNT(*) AS c FROM p GROUP BY dst)) AS max_in_degree,
       (SELECT MAX(degree) FROM d) AS max_degree,
       (SELECT CAST(COALESCE(SUM(degree * (degree - 1) / 2), 0) AS BIGINT) FROM d) AS n_triplets
"""


def simplified_links(spark: SparkSession, root: str) -> DataFrame:
    """Undirected simple form: every edge in both directions once, no self loops."""
    return G.undirected(graph_pairs(spark, root)).select(F.col("a").alias("src"), F.col("b").alias("dst"))


SIMPLIFIED_LINKS_SQL = _GRAPH_SQL + "SELECT a AS src, b AS dst FROM u"


def max_degree_subgraph(spark: SparkSession, root: str, max_degree: int = 1000) -> DataFrame:
    """Pairs left after removing nodes joined to more than ``max_degree`` other nodes."""
    p = graph_pairs(spark, root)
    heavy = G.degrees(G.undirected(p)).where(F.col("degree") > max_degree).select("id")
    kept = p.join(heavy.withColumnRenamed("id", "src"), "src", "left_anti")
    kept = kept.join(heavy.withColumnRenamed("id", "dst"), "dst", "left_anti")
    return kept.select("src", "dst")


MAX_DEGREE_SUBGRAPH_SQL = _GRAPH_SQL + """,
h AS (SELECT a FROM u GROUP BY a HAVING COUNT(*) > 1000)
SELECT src, dst FROM p WHERE src NOT IN (SELECT a FROM h) AND dst NOT IN (SELECT a FROM h)
"""


def _links_and_reverses(spark, root):
    links = read_table(spark, root, "links", ["src", "dst"])
    return links, links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def mutual_links(spark: SparkSession, root: str) -> DataFrame:
    """Bag intersection of the links with their reverses: min(m, n) copies of each pair.

    ``intersectAll`` is planned as a count per distinct pair on each side
    (combined map-side) and a generate step that replicates the kept rows.
    """
    links, reverses = _links_and_reverses(spark, root)
    return links.intersectAll(reverses)


MUTUAL_LINKS_SQL = """
WITH c AS (SELECT src, dst, COUNT(*) AS m FROM links GROUP BY 1, 2)
SELECT x.src, x.dst FROM c x JOIN c y ON x.src = y.dst AND x.dst = y.src, range(0, LEAST(x.m, y.m)) r(i)
"""


def one_way_links(spark: SparkSession, root: str) -> DataFrame:
    """Bag difference of the links minus their reverses: max(m - n, 0) copies of each pair."""
    links, reverses = _links_and_reverses(spark, root)
    return links.exceptAll(reverses)


ONE_WAY_LINKS_SQL = """
WITH c AS (SELECT src, dst, COUNT(*) AS m FROM links GROUP BY 1, 2)
SELECT x.src, x.dst FROM c x LEFT JOIN c y ON x.src = y.dst AND x.dst = y.src,
     range(0, GREATEST(x.m - COALESCE(y.m, 0), 0)) r(i)
"""


def graph_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pairs counted between label groups (each node's group is its nodes.label)."""
    p = graph_pairs(spark, root)
    lab = read_table(spark, root, "nodes", ["node_id", "label"])
    j = (p.join(lab.select(F.col("node_id").alias("src"), F.col("label").alias("src_label")), "src")
          .join(lab.select(F.col("node_id").alias("dst"), F.col("label").alias("dst_label")), "dst"))
    return j.groupBy("src_label", "dst_label").agg(F.count(F.lit(1)).alias("n_links"))


def label_groups(spark: SparkSession, root: str) -> DataFrame:
    """The node groups of :func:`graph_summary`: label and node count."""
    return read_table(spark, root, "nodes", ["label"]).groupBy("label").agg(F.count(F.lit(1)).alias("n_nodes"))


def write_graph_summary(spark: SparkSession, root: str, path: str) -> None:
    """Write the group-to-group link counts and the node groups under ``path``."""
    graph_summary(spark, root).write.mode("overwrite").parquet(f"{path}/links")
    label_groups(spark, root).write.mode("overwrite").parquet(f"{path}/groups")


GRAPH_SUMMARY_SQL = _GRAPH_SQL + """
SELECT a.label AS src_label, b.label AS dst_label, COUNT(*) AS n_links
FROM p JOIN nodes a ON p.src = a.node_id JOIN nodes b ON p.dst = b.node_id GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- triangles and similarity

def triangles(spark: SparkSession, root: str) -> DataFrame:
    """Every triangle of the undirected graph once, as a < b < c."""
    return G.triangles(G.canonical_edges(graph_pairs(spark, root)))


TRIANGLES_SQL = _GRAPH_SQL + """
SELECT x.a AS a, x.b AS b, y.b AS c FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN u z ON z.a = x.b AND z.b = y.b
WHERE x.a < x.b
"""


def clustering_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Local clustering coefficient 2t / (d(d - 1)) of every node; null when d < 2."""
    p = graph_pairs(spark, root)
    deg = G.degrees(G.undirected(p))
    tri = G.triangles(G.canonical_edges(p))
    per_node = tri.select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_triangles"))
    j = vertices(spark, root).join(deg, "id", "left").join(per_node, "id", "left")
    d = F.coalesce("degree", F.lit(0))
    t = F.coalesce("n_triangles", F.lit(0))
    return j.select(F.col("id").alias("node_id"), d.alias("degree"), t.alias("n_triangles"),
                    F.when(d >= 2, 2.0 * t / (d * (d - 1))).alias("coefficient"))


CLUSTERING_COEFFICIENTS_SQL = _GRAPH_SQL + """,
d AS (SELECT a, COUNT(*) AS degree FROM u GROUP BY a),
t AS (SELECT x.a AS v, COUNT(*) AS n FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN u z ON z.a = x.b AND z.b = y.b
      GROUP BY x.a)
SELECT node_id, COALESCE(degree, 0) AS degree, COALESCE(n, 0) AS n_triangles,
       CASE WHEN COALESCE(degree, 0) >= 2 THEN 2.0 * COALESCE(n, 0) / (degree * (degree - 1)) END AS coefficient
FROM nodes LEFT JOIN d ON d.a = node_id LEFT JOIN t ON t.v = node_id
"""


def jaccard_index(spark: SparkSession, root: str) -> DataFrame:
    """Jaccard similarity of every node pair u < v that shares a neighbour."""
    pairs = shared_groups(G.undirected(graph_pairs(spark, root)), "a", "b", sizes=True)
    union = F.col("u_size") + F.col("v_size") - F.col("shared")
    return pairs.select("u", "v", "shared", union.alias("union_size"), (F.col("shared") / union).alias("score"))


JACCARD_INDEX_SQL = _GRAPH_SQL + """,
d AS (SELECT a, COUNT(*) AS degree FROM u GROUP BY a),
s AS (SELECT x.b AS u, y.b AS v, COUNT(*) AS shared FROM u x JOIN u y ON x.a = y.a AND x.b < y.b GROUP BY 1, 2)
SELECT s.u, s.v, shared, du.degree + dv.degree - shared AS union_size,
       shared / (du.degree + dv.degree - shared) AS score
FROM s JOIN d du ON du.a = s.u JOIN d dv ON dv.a = s.v
"""


def adamic_adar(spark: SparkSession, root: str) -> DataFrame:
    """Adamic-Adar score: sum over common neighbours w of 1 / ln(|N(w)|)."""
    nb = G.undirected(graph_pairs(spark, root))
    deg = G.degrees(nb)
    # Only vertices with two or more neighbours can be a common neighbour; they have ln(d) > 0.
    shareable = deg.where(F.col("degree") >= 2).select(F.col("id").alias("a"), (1.0 / F.log("degree")).alias("_w"))
    pairs = shared_groups(nb.join(shareable, "a"), "a", "b", "_w")
    return pairs.select("u", "v", F.col("shared").alias("score"))


ADAMIC_ADAR_SQL = _GRAPH_SQL + """,
d AS (SELECT a, COUNT(*) AS degree FROM u GROUP BY a)
SELECT x.b AS u, y.b AS v, SUM(1.0 / ln(d.degree)) AS score
FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN d ON d.a = x.a GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- triadic census

TRIAD_TYPES = ["003", "012", "102", "021D", "021U", "021C", "111D", "111U", "030T", "030C", "201", "120D",
               "120U", "120C", "210", "300"]


def triadic_census(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all 16 directed triad types over every unordered node triple.

    Only connected triples are touched: dyads give the one-edge types, degree
    combinatorics per centre the two-edge types, triangles the three-edge
    types (and corrections), and 003 is the rest of C(n, 3).
    """
    p = graph_pairs(spark, root).where(F.col("src") != F.col("dst"))
    n = vertices(spark, root).count()
    # dyad kind relative to its smaller end: 'm' mutual, 'f' small -> large, 'b' large -> small
    dy = (p.select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"),
                   F.when(F.col("src") < F.col("dst"), 1).otherwise(2).alias("bit"))
           .groupBy("lo", "hi").agg(F.bit_or("bit").alias("bits")))
    dy = dy.select("lo", "hi", F.when(F.col("bits") == 3, "m").when(F.col("bits") == 1, "f").otherwise("b")
                   .alias("kind"))
    dy = G.materialize(dy)
    nb = dy.select(F.col("lo").alias("a"), F.col("hi").alias("b")).unionByName(
        dy.select(F.col("hi").alias("a"), F.col("lo").alias("b")))
    deg = G.degrees(nb)
    # Common neighbours of a connected pair are the triangles through that edge.
    tri = G.materialize(G.triangles(dy.select(F.col("lo").alias("a"), F.col("hi").alias("b"))))
    common = (tri.select(F.explode(F.array(F.struct(F.col("a").alias("lo"), F.col("b").alias("hi")),
                                           F.struct(F.col("a").alias("lo"), F.col("c").alias("hi")),
                                           F.struct(F.col("b").alias("lo"), F.col("c").alias("hi")))).alias("e"))
                 .groupBy(F.col("e.lo").alias("lo"), F.col("e.hi").alias("hi")).agg(F.count(F.lit(1)).alias("shared")))
    one_edge = (dy.join(common, ["lo", "hi"], "left")
                  .join(deg.select(F.col("id").alias("lo"), F.col("degree").alias("dl")), "lo")
                  .join(deg.select(F.col("id").alias("hi"), F.col("degree").alias("dh")), "hi")
                  .select(F.when(F.col("kind") == "m", "102").otherwise("012").alias("triad_type"),
                          (F.lit(n) - (F.col("dl") + F.col("dh") - F.coalesce("shared", F.lit(0))))
                          .cast("decimal(38,0)").alias("n")))
    # kind of each dyad seen from one end: 'o' out only, 'i' in only, 'm' mutual
    side = dy.select(F.col("lo").alias("c"), F.col("hi").alias("x"),
                     F.when(F.col("kind") == "m", "m").when(F.col("kind") == "f", "o").otherwise("i").alias("k")
                     ).unionByName(
        dy.select(F.col("hi").alias("c"), F.col("lo").alias("x"),
                  F.when(F.col("kind") == "m", "m").when(F.col("kind") == "f", "i").otherwise("o").alias("k")))
    cnt = side.groupBy("c").agg(*[F.sum(F.when(F.col("k") == k, 1).otherwise(0)).cast("decimal(38,0)").alias(k)
                                  for k in ("o", "i", "m")])

    def c2(col):
        return F.col(col) * (F.col(col) - 1) / 2

    centre = cnt.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("triad_type"), e.cast("decimal(38,0)").alias("n")) for t, e in [
            ("021D", c2("o")), ("021U", c2("i")), ("021C", F.col("o") * F.col("i")),
            ("111D", F.col("m") * F.col("i")), ("111U", F.col("m") * F.col("o")), ("201", c2("m"))]])))
    # triangles with their three dyad kinds
    k = dy.select("lo", "hi", "kind")
    tri = (tri.join(k.select(F.col("lo").alias("a"), F.col("hi").alias("b"), F.col("kind").alias("ab")), ["a", "b"])
              .join(k.select(F.col("lo").alias("a"), F.col("hi").alias("c"), F.col("kind").alias("ac")), ["a", "c"])
              .join(k.select(F.col("lo").alias("b"), F.col("hi").alias("c"), F.col("kind").alias("bc")), ["b", "c"]))

    def seen(kind, from_small):
        # kind of a dyad as seen from one end: from its smaller end, or its larger end
        if from_small:
            return F.when(kind == "m", "m").when(kind == "f", "o").otherwise("i")
        return F.when(kind == "m", "m").when(kind == "f", "i").otherwise("o")

    ab, ac, bc = F.col("ab"), F.col("ac"), F.col("bc")
    corners = F.array(F.array(seen(ab, True), seen(ac, True)), F.array(seen(ab, False), seen(bc, True)),
                      F.array(seen(ac, False), seen(bc, False)))
    combo = {("o", "o"): "021D", ("i", "i"): "021U", ("i", "o"): "021C", ("o", "i"): "021C",
             ("i", "m"): "111D", ("m", "i"): "111D", ("m", "o"): "111U", ("o", "m"): "111U", ("m", "m"): "201"}
    corner = tri.select(F.explode(corners).alias("ks"))
    ctype = F.lit(None).cast("string")
    for (x, y), t in combo.items():
        ctype = F.when((F.col("ks")[0] == x) & (F.col("ks")[1] == y), t).otherwise(ctype)
    closed_pairs = corner.select(ctype.alias("triad_type"), F.lit(-1).cast("decimal(38,0)").alias("n"))
    # classify each triangle
    outs = [F.size(F.filter(F.array(*ks), lambda z: (z == "o") | (z == "m"))) for ks in (
        (seen(ab, True), seen(ac, True)), (seen(ab, False), seen(bc, True)), (seen(ac, False), seen(bc, False)))]
    ins = [F.size(F.filter(F.array(*ks), lambda z: (z == "i") | (z == "m"))) for ks in (
        (seen(ab, True), seen(ac, True)), (seen(ab, False), seen(bc, True)), (seen(ac, False), seen(bc, False)))]
    mutual = (F.when(ab == "m", 1).otherwise(0) + F.when(ac == "m", 1).otherwise(0) + F.when(bc == "m", 1).otherwise(0))
    # for one mutual dyad, the node outside it: a if bc mutual, b if ac mutual, c if ab mutual
    z_out = F.when(bc == "m", outs[0]).when(ac == "m", outs[1]).otherwise(outs[2])
    z_in = F.when(bc == "m", ins[0]).when(ac == "m", ins[1]).otherwise(ins[2])
    cycle = (outs[0] == 1) & (outs[1] == 1) & (outs[2] == 1)
    ttype = (F.when(mutual == 3, "300").when(mutual == 2, "210")
              .when(mutual == 1, F.when(z_out == 2, "120D").when(z_in == 2, "120U").otherwise("120C"))
              .otherwise(F.when(cycle, "030C").otherwise("030T")))
    three = tri.select(ttype.alias("triad_type"), F.lit(1).cast("decimal(38,0)").alias("n"))
    parts = one_edge.unionByName(centre).unionByName(closed_pairs).unionByName(three)
    counted = parts.groupBy("triad_type").agg(F.sum("n").cast("decimal(38,0)").alias("n"))
    counted = G.materialize(counted)
    connected = counted.agg(F.sum("n")).first()[0] or 0
    empty = spark.createDataFrame([(t,) for t in TRIAD_TYPES], "triad_type string")
    out = empty.join(counted, "triad_type", "left").select(
        "triad_type", F.coalesce("n", F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("n"))
    total = comb(n, 3) - int(connected)
    return out.select("triad_type", F.when(F.col("triad_type") == "003", F.lit(total).cast("decimal(38,0)"))
                      .otherwise(F.col("n")).alias("n"))


# --------------------------------------------------------------------------- iterative jobs

def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Weakly connected component of every node: the smallest node_id in it."""
    cc = G.connected_components(vertices(spark, root), G.undirected(graph_pairs(spark, root)))
    return cc.select(F.col("id").alias("node_id"), "component")


def _weighted_pairs(spark, root, links=None):
    links = links if links is not None else read_table(spark, root, "links", ["src", "dst", "weight"])
    w = G.known_pairs(links.where(F.col("weight").isNotNull()), vertices(spark, root), extra=["weight"])
    return w.groupBy("src", "dst").agg(F.min("weight").alias("weight"))


def _source(spark, root) -> int:
    return read_table(spark, root, "nodes", ["node_id"]).agg(F.min("node_id")).first()[0]


def shortest_paths(spark: SparkSession, root: str) -> DataFrame:
    """Least total weight from the smallest node_id to every node (largest double if unreachable)."""
    d = G.shortest_paths(vertices(spark, root), G.materialize(_weighted_pairs(spark, root)), _source(spark, root))
    return d.select(F.col("id").alias("node_id"), "distance")


CUTOFF = "2026-03-05 00:00:00"


def incremental_sssp(spark: SparkSession, root: str) -> DataFrame:
    """Shortest paths repaired after removing every link created on or after 2026-03-05.

    Distances of the full graph stay valid for nodes still reached by a
    shortest-path edge whose weight did not change (found by reachability over
    those tight edges); every other node is reset and the search resumes from
    the kept distances. The result equals a recomputation from scratch.
    """
    v = vertices(spark, root)
    src = _source(spark, root)
    links = read_table(spark, root, "links", ["src", "dst", "weight", "created_at"])
    old_w = G.materialize(_weighted_pairs(spark, root, links))
    new_w = G.materialize(_weighted_pairs(spark, root, links.where(F.col("created_at") < F.lit(CUTOFF).cast(
        "timestamp_ntz"))))
    old = G.shortest_paths(v, old_w, src).where(F.col("distance") < G.MAX_DOUBLE)
    old = G.materialize(old)
    tight = (old_w.join(old.select(F.col("id").alias("src"), F.col("distance").alias("ds")), "src")
                  .join(old.select(F.col("id").alias("dst"), F.col("distance").alias("dd")), "dst")
                  .where(F.col("ds") + F.col("weight") == F.col("dd"))
                  .join(new_w.select("src", "dst", F.col("weight").alias("nw")), ["src", "dst"])
                  .where(F.col("nw") == F.col("weight")).select("src", "dst"))
    start = spark.createDataFrame([(int(src),)], "id long")
    safe = G.reachable(start, tight)
    seed = old.join(safe, "id", "left_semi")
    d = G.shortest_paths(v, new_w, src, seed=seed)
    return d.select(F.col("id").alias("node_id"), "distance")


def transitive_closure(spark: SparkSession, root: str) -> DataFrame:
    """All ordered node pairs joined by a directed path of one or more pairs."""
    return M.reachable_pairs(graph_pairs(spark, root))


TRANSITIVE_CLOSURE_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT src, dst FROM links
           WHERE src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)),
r(src, dst) AS (SELECT src, dst FROM p UNION SELECT r.src, p.dst FROM r JOIN p ON r.dst = p.src)
SELECT src, dst FROM r
"""


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank after ten iterations with damping 0.85; self loops dropped."""
    p = graph_pairs(spark, root).where(F.col("src") != F.col("dst"))
    r = G.pagerank(vertices(spark, root), G.materialize(p), 10, 0.85)
    return r.select(F.col("id").alias("node_id"), "rank")


def hits_scores(spark: SparkSession, root: str) -> DataFrame:
    """Hub and authority scores after ten iterations; self loops dropped."""
    p = graph_pairs(spark, root).where(F.col("src") != F.col("dst"))
    h = G.hits(vertices(spark, root), G.materialize(p), 10)
    return h.select(F.col("id").alias("node_id"), "hub", "authority")


def label_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Each node adopts the most frequent label among its in-neighbours (ties to highest)."""
    p = G.materialize(graph_pairs(spark, root).where(F.col("src") != F.col("dst")))
    labels = read_table(spark, root, "nodes", ["node_id", "label"]).select(F.col("node_id").alias("id"), "label")
    out = G.label_propagation(labels, p, 10)
    return out.select(F.col("id").alias("node_id"), "label")


def community_detection(spark: SparkSession, root: str) -> DataFrame:
    """Communities by scored label propagation with hop attenuation over the undirected graph.

    Edge weight is the pair's smallest link weight (1 when all are null).
    """
    links = read_table(spark, root, "links", ["src", "dst", "weight"])
    w = G.known_pairs(links, vertices(spark, root), extra=["weight"]).where(F.col("src") != F.col("dst"))
    w = w.groupBy("src", "dst").agg(F.coalesce(F.min("weight"), F.lit(1.0)).alias("weight"))
    both = (w.select(F.col("src").alias("a"), F.col("dst").alias("b"), "weight")
             .unionByName(w.select(F.col("dst").alias("a"), F.col("src").alias("b"), "weight"))
             .groupBy("a", "b").agg(F.min("weight").alias("weight")))
    labels = read_table(spark, root, "nodes", ["node_id", "label"]).select(F.col("node_id").alias("id"), "label")
    out = G.community_detection(labels, G.materialize(both), iterations=10, delta=0.5)
    return out.select(F.col("id").alias("node_id"), "label", "score")


def strongly_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Nodes that can all reach each other, named by the smallest node_id among them."""
    found = M.strongly_connected_components(vertices(spark, root), graph_pairs(spark, root))
    return found.select(F.col("id").alias("node_id"), "component")


STRONGLY_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT src, dst FROM links
           WHERE src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)),
r(src, dst) AS (SELECT src, dst FROM p UNION SELECT r.src, p.dst FROM r JOIN p ON r.dst = p.src),
s AS (SELECT a.src AS node_id, MIN(a.dst) AS least FROM r a JOIN r b ON b.src = a.dst AND b.dst = a.src GROUP BY 1)
SELECT node_id, LEAST(node_id, COALESCE(least, node_id)) AS component FROM nodes LEFT JOIN s USING (node_id)
"""
