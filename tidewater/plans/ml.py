"""Model jobs: k-means over embeddings and per-window regression applied forward."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import MICROS_PER_HOUR, add_micros, bucket_start
from tidewater.operators import graph as G
from tidewater.sources.tables import read_table


def squared_distance(vec: Column, centre: list[float]) -> Column:
    """Squared Euclidean distance between an array column and a fixed vector (JVM-side)."""
    c = F.array(*[F.lit(float(x)) for x in centre])
    return F.aggregate(F.zip_with(vec, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)


def nearest(vec: Column, centres: list[list[float]]) -> Column:
    """1-based index of the nearest centre, ties to the lower index."""
    cands = [F.struct(squared_distance(vec, c).alias("d"), F.lit(i + 1).alias("i")) for i, c in enumerate(centres)]
    return (F.least(*cands) if len(cands) > 1 else cands[0]).getField("i")


def kmeans(points: DataFrame, centres: list[list[float]], iterations: int) -> tuple[DataFrame, list[list[float]]]:
    """Lloyd iterations from the given centres over ``(id, vec array<double>)``.

    Only the k centres (k x d numbers) come back to the driver between rounds;
    assignment and means run as distributed jobs. A centre without points stays.
    """
    pts = G.materialize(points)
    for _ in range(iterations):
        assigned = pts.withColumn("cluster_id", nearest(F.col("vec"), centres))
        means = (assigned.groupBy("cluster_id")
                         .agg(Summarizer.mean(array_to_vector("vec")).alias("m"))
                         .select("cluster_id", vector_to_array("m").alias("m")).collect())
        moved = {r["cluster_id"]: list(r["m"]) for r in means}
        centres = [moved.get(i + 1, c) for i, c in enumerate(centres)]
    return pts.withColumn("cluster_id", nearest(F.col("vec"), centres).cast("int")), centres


def kmeans_embeddings(spark: SparkSession, root: str, k: int = 4, iterations: int = 10) -> DataFrame:
    """Cluster embeddings with k-means from the four smallest-id points as starting centres."""
    e = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    e = e.where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull()))
    dim = e.orderBy("vec_id").select(F.size("embedding")).first()[0]
    pts = e.where(F.size("embedding") == dim).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: x.cast("double")).alias("vec"))
    start = [list(r["vec"]) for r in pts.orderBy("id").limit(k).collect()]
    out, _ = kmeans(pts, start, iterations)
    return out.select(F.col("id").alias("vec_id"), "cluster_id")


def incremental_learning(spark: SparkSession, root: str) -> DataFrame:
    """Fit fuel rate against speed per one-hour window and apply each window's model
    to the readings of the next window.

    Training rows are readings with speed and fuel; predictions are made for
    every reading with a speed. Readings whose previous hour had no model get
    no prediction.
    """
    r = read_table(spark, root, "car_telemetry", ["car_id", "ts", "speed_kmh", "fuel_lph"]).dropDuplicates(
        ["car_id", "ts"])
    r = r.withColumn("window_start", bucket_start("ts", MICROS_PER_HOUR))
    train = r.where(F.col("speed_kmh").isNotNull() & F.col("fuel_lph").isNotNull())
    models = train.groupBy("window_start").agg(
        F.regr_intercept("fuel_lph", "speed_kmh").alias("theta0"), F.regr_slope("fuel_lph", "speed_kmh").alias("theta1"),
        F.count(F.lit(1)).alias("n_train"))
    models = models.where(F.col("theta1").isNotNull()).select(
        add_micros("window_start", MICROS_PER_HOUR).alias("window_start"),
        F.col("window_start").alias("model_window_start"), "theta0", "theta1", "n_train")
    pred = r.where(F.col("speed_kmh").isNotNull()).join(models, "window_start")
    return pred.select("car_id", "ts", "speed_kmh", "fuel_lph", "model_window_start",
                       (F.col("theta0") + F.col("theta1") * F.col("speed_kmh")).alias("predicted_fuel_lph"))
