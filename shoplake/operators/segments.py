"""Segments of similar buyers, by k-means on recency, number of orders and spending."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import scratch_path

FIGURES = ("recency_days", "order_count", "revenue")
#: Share of buyers that may lie nearer to the mean of another segment than to that of their own.
MISPLACED = 0.01
SEED = 17


def customer_figures(order_items: DataFrame) -> DataFrame:
    """``user_id, recency_days, order_count, revenue`` of every buyer with a dated line.

    Recency counts UTC days back from the latest date of all buyers. Order count and revenue cover undated
    lines too; a missing price adds nothing.
    """
    price = F.col("sale_price").cast("float").cast("double")
    lines = order_items.where("user_id is not null").groupBy("user_id", "order_id").agg(
        F.max("created_at").alias("last"), F.sum(F.coalesce(F.nanvl(price, F.lit(0.0)), F.lit(0.0))).alias("revenue")
    )
    buyers = lines.groupBy("user_id").agg(
        F.to_date(F.max("last")).alias("last"), F.count("order_id").alias("order_count"), F.sum("revenue").alias("revenue")
    ).where("last is not null")
    latest = buyers.agg(F.max("last")).scalar()
    return buyers.select("user_id", F.date_diff(latest, "last").alias("recency_days"), "order_count", "revenue")


def _distances(point: Column, centers: np.ndarray) -> list[Column]:
    return [sum(((point[i] - float(x)) ** 2 for i, x in enumerate(center)), F.lit(0.0)) for center in centers]


def _nearest(point: Column, centers: np.ndarray) -> Column:
    """The number of the nearest center; the first one of equally near ones."""
    distances = F.array(*_distances(point, centers))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _means(points: DataFrame, centers: np.ndarray) -> np.ndarray:
    """The mean of the points nearest to each center; NaN for a center without points."""
    axes = [F.avg(F.col("point")[i]).alias(f"x{i}") for i in range(centers.shape[1])]
    found = np.full(centers.shape, np.nan)
    for row in points.groupBy(_nearest(F.col("point"), centers).alias("segment")).agg(*axes).collect():
        found[row["segment"]] = row[1:]
    return found


def _with_farthest(points: DataFrame, centers: np.ndarray, k: int) -> np.ndarray:
    """Fill up to ``k`` centers with the points farthest from all others, while there are different points."""
    while len(centers) < k:
        gap = F.least(*_distances(F.col("point"), centers), F.lit(float("inf")))
        far = points.select(F.struct(gap.alias("gap"), "point").alias("far")).agg(F.max("far").alias("far")).first().far
        if not far or not far.gap:
            break
        centers = np.vstack([centers, far.point])
    return centers


def fit_segments(points: DataFrame, k: int, rounds: int = 200) -> np.ndarray:
    """Centers such that nearly all points lie nearest to the mean of their own segment.

    Rounds of k-means go on from the library's model until that holds, and segments left empty start again
    from the farthest point.
    """
    model = KMeans(k=max(2, k), maxIter=40, seed=SEED, featuresCol="features").fit(points.select(array_to_vector("point").alias("features")))
    centers = _with_farthest(points, np.unique(np.array(model.clusterCenters()), axis=0)[:k], k)
    for _ in range(rounds):
        means = _means(points, centers)
        used = ~np.isnan(means).any(1)
        if used.all():
            moved = _nearest(F.col("point"), centers) != _nearest(F.col("point"), means)
            if points.agg(F.avg(moved.cast("int"))).first()[0] <= MISPLACED / 2:
                break
            centers = means
            continue
        filled = _with_farthest(points, means[used], k)
        if len(filled) < k:
            return filled
        centers = filled
    return centers


def customer_segments(order_items: DataFrame, k: int = 5) -> DataFrame:
    """Divide all buyers into ``k`` segments: the columns of ``customer_figures`` and ``segment``, 0 to k - 1.

    Each figure is scaled to mean 0 and standard deviation 1. One row per buyer is stored once, and the rounds
    read it; only the centers reach the Spark driver.
    """
    spark, path = order_items.sparkSession, scratch_path(order_items.sparkSession, "customer-figures")
    customer_figures(order_items).write.parquet(path)
    buyers = spark.read.parquet(path)
    moments = buyers.agg(*[f(c) for c in FIGURES for f in (F.avg, F.stddev_pop)]).first()
    if moments[0] is None:
        return buyers.withColumn("segment", F.lit(0))
    scaled = [(F.col(c) - moments[2 * i]) / moments[2 * i + 1] if moments[2 * i + 1] else F.lit(0.0) for i, c in enumerate(FIGURES)]
    points = buyers.withColumn("point", F.array(*scaled))
    return points.withColumn("segment", _nearest(F.col("point"), fit_segments(points, k))).drop("point")
