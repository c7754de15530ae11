"""Parallel generators of standard graphs as edge tables ``(src, dst)``.

Every generator starts from ``spark.range`` and derives edges arithmetically,
so the edges are produced by all tasks at once. Undirected graphs list each
edge in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _both(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def complete_graph(spark: SparkSession, n: int) -> DataFrame:
    """Every ordered pair of distinct vertices 0..n-1."""
    v = spark.range(n).select(F.col("id").alias("src"))
    return v.select("src", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("dst")) \
            .where(F.col("src") != F.col("dst"))


def path_graph(spark: SparkSession, n: int) -> DataFrame:
    """0 - 1 - ... - (n-1), undirected."""
    return _both(spark.range(max(n - 1, 0)).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")))


def cycle_graph(spark: SparkSession, n: int) -> DataFrame:
    """A path closed into a ring, undirected."""
    return _both(spark.range(n).select(F.col("id").alias("src"), F.pmod(F.col("id") + 1, F.lit(n)).alias("dst")))


def star_graph(spark: SparkSession, n: int) -> DataFrame:
    """Vertex 0 joined to 1..n-1, undirected."""
    return _both(spark.range(1, n).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst")))


def grid_graph(spark: SparkSession, dims: list[tuple[int, bool]]) -> DataFrame:
    """A grid with one ``(size, wrap)`` per dimension; vertex ids are mixed-radix numbers."""
    total = 1
    for size, _ in dims:
        total *= size
    v = spark.range(total)
    parts = []
    stride = 1
    for size, wrap in dims:
        coord = F.floor(F.col("id") / stride) % size
        step = F.when(coord + 1 < size, F.col("id") + stride)
        if wrap and size > 2:
            step = step.otherwise(F.col("id") - (size - 1) * stride)
        parts.append(v.select(F.col("id").alias("src"), step.alias("dst")).where(F.col("dst").isNotNull()))
        stride *= size
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.unionByName(p)
    return _both(edges)


def hypercube_graph(spark: SparkSession, dimensions: int) -> DataFrame:
    """Vertices 0..2^d-1 joined when their ids differ in one bit, undirected."""
    v = spark.range(1 << dimensions)
    bits = F.explode(F.array(*[F.lit(1 << b) for b in range(dimensions)]))
    return v.select(F.col("id").alias("src"), bits.alias("bit")).select(
        "src", F.col("src").bitwiseXOR(F.col("bit")).alias("dst"))


def rmat_graph(spark: SparkSession, scale: int, edge_factor: int, a: float = 0.57, b: float = 0.19,
               c: float = 0.19, seed: int = 42) -> DataFrame:
    """R-MAT: ``edge_factor * 2^scale`` directed edges, each placed by ``scale``
    recursive quadrant choices with probabilities a, b, c and 1 - a - b - c."""
    n_edges = edge_factor << scale
    e = spark.range(n_edges)
    src, dst = F.lit(0).cast("long"), F.lit(0).cast("long")
    for level in range(scale):
        r = F.rand(seed * 1_000_003 + level)
        right = (r >= a) & (r < a + b) | (r >= a + b + c)
        down = r >= a + b
        bit = F.lit(1 << (scale - 1 - level)).cast("long")
        src = src + F.when(down, bit).otherwise(0)
        dst = dst + F.when(right, bit).otherwise(0)
    return e.select(src.alias("src"), dst.alias("dst"))
