"""K-means zones with MLlib: fit, centre tables, per-centre size and spread, save and load."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.columns import DISTANCES, squared_distance, with_nearest
from wayfarer.schemas import CENTRE_SCHEMA
from wayfarer.session import attempt_name


def fit_kmeans(points: DataFrame, k: int, seed: int, max_iter: int | None = None,
               cols: Sequence[str] = ("lat", "lon")) -> KMeansModel:
    """Fit k-means on ``cols`` of the rows where all are non-null.

    Rows are dealt by position into as many partitions as a shuffle has and sorted there, so
    the same rows and seed give the same centres however their files are laid out. Only
    the feature vector is kept in memory (and on disk beyond it) while MLlib iterates, and
    it is released once the model is fitted.
    """
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clean = points.select(*cols).dropna().repartition(parts, *cols).sortWithinPartitions(*cols)
    vectors = VectorAssembler(inputCols=list(cols), outputCol="features").transform(clean).select("features")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        est = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cid")
        if max_iter is not None:
            est = est.setMaxIter(max_iter)
        return est.fit(vectors)
    finally:
        vectors.unpersist()


def centres_of(model: KMeansModel) -> list[tuple[int, float, float]]:
    """``(cid, clat, clon)`` with ``cid`` the centre's position; the count comes from the model."""
    return [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]


def centres_frame(spark: SparkSession, centres: Sequence[tuple[int, float, float]]) -> DataFrame:
    return spark.createDataFrame(list(centres), CENTRE_SCHEMA)


def cluster_summary(points: DataFrame, centres: Sequence[tuple[int, float, float]],
                    spark: SparkSession, size_name: str = "size", with_sse: bool = True) -> DataFrame:
    """One row per centre: rows whose nearest centre it is (ties to the smaller id) and their SSE.

    Assignment is a narrow projection; the per-centre sums are partial aggregates, so
    a zone holding a large share of the rows costs one record per task. Centres with no
    rows report 0. The centre table has one row per centre of a fitted model.
    """
    located = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("lat", "lon")
    assigned = with_nearest(located, centres)
    aggs = [F.count("*").alias(size_name)]
    if with_sse:
        aggs.append(F.sum("_d2").alias("sse"))
    per = non_null_key(assigned.groupBy("cid").agg(*aggs))
    table = centres_frame(spark, centres)
    out = table.join(F.broadcast(per), "cid", "left")
    cols = ["cid", "clat", "clon", F.coalesce(size_name, F.lit(0)).cast("long").alias(size_name)]
    if with_sse:
        cols.append(F.coalesce("sse", F.lit(0.0)).alias("sse"))
    return out.select(*cols).orderBy("cid")


def separation(points: DataFrame, centres: Sequence[tuple[int, float, float]]) -> tuple[float, float | None]:
    """``(sse, silhouette)`` of the zones that rows fall in, exact and without comparing rows in pairs.

    The mean squared distance from a row to those of a zone is its squared distance to their
    mean plus their variance, so a count, a mean and a variance of each zone are all that the
    rows are compared with. A row alone in its zone counts 0. The silhouette is None if fewer
    than two zones have rows. Rows without a position are left out.
    """
    located = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("lat", "lon")
    assigned = with_nearest(located, centres)
    # Sums of differences from the centre, which lose no digits to the size of the coordinates.
    zones = sorted(tuple(r) for r in assigned.groupBy("cid", "clat", "clon").agg(
        F.count("*"), F.sum(F.col("lat") - F.col("clat")), F.sum(F.col("lon") - F.col("clon")), F.sum("_d2")).collect())
    sse = float(sum(z[6] for z in zones))
    if len(zones) < 2:
        return sse, None
    cid, clat, clon, size, dlat, dlon, squares = (np.array(c, np.float64) for c in zip(*zones))
    mean_lat, mean_lon = clat + dlat / size, clon + dlon / size
    variance = squares / size - (dlat / size) ** 2 - (dlon / size) ** 2

    @F.arrow_udf("double")
    def silhouette(lat: pa.Array, lon: pa.Array, zone: pa.Array) -> pa.Array:
        x, y = lat.to_numpy(zero_copy_only=False), lon.to_numpy(zero_copy_only=False)
        out, own_zone = np.zeros(len(x)), np.searchsorted(cid, zone.to_numpy(zero_copy_only=False))
        step = max(1, DISTANCES // len(cid))
        for at in range(0, len(x), step):
            part, own = slice(at, at + step), own_zone[at:at + step]
            far = (x[part, None] - mean_lat) ** 2 + (y[part, None] - mean_lon) ** 2 + variance
            rows = np.arange(len(own))
            inner = far[rows, own] * size[own] / np.maximum(size[own] - 1, 1)
            far[rows, own] = np.inf
            outer = far.min(axis=1)
            most = np.maximum(inner, outer)
            out[part] = np.where((size[own] > 1) & (most > 0), (outer - inner) / np.where(most > 0, most, 1), 0)
        return pa.array(out)

    return sse, assigned.agg(F.avg(silhouette("lat", "lon", "cid"))).first()[0]


def non_null_key(per_centre: DataFrame) -> DataFrame:
    """Mark a per-centre summary's ``cid`` as never null before it is joined.

    Every summarised row has a centre. Without this, the join's inferred ``cid IS NOT
    NULL`` is pushed below the aggregation and evaluates the assignment a second time
    per row.
    """
    return per_centre.withColumn("cid", F.coalesce(F.col("cid"), F.lit(-1)))


def save_model(model, path: str) -> None:
    """Save an MLlib model at ``path`` in place of any earlier one.

    Each save is a version of its own below ``path``, marked once it is complete, and
    :func:`load_model` reads the newest. Nothing is deleted, so a reader of the version
    before is not disturbed and a failed save changes nothing.
    """
    version = f"{path}/version={attempt_name()}"
    model.write().save(f"{version}/model")
    SparkSession.active().range(1).write.parquet(f"{version}/complete")


def load_model(path: str, kind=KMeansModel):
    """The newest complete model saved at ``path``."""
    saved = SparkSession.active().read.parquet(f"{path}/version=*/complete").select("_metadata.file_path")
    newest = saved.agg(F.max(F.regexp_extract("file_path", "/version=([^/]+)/complete/", 1))).first()[0]
    return kind.load(f"{path}/version={newest}/model")


def distance_to(lat: str, lon: str, clat: str, clon: str):
    return squared_distance(lat, lon, clat, clon)
