"""Ride-pickup zone jobs and fire-zone jobs over a folder of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import clustering as km
from wayfarer.operators import geo
from wayfarer.functions.columns import with_nearest
from wayfarer.operators.sampling import with_split
from wayfarer.plans.models import fitted
from wayfarer.session import run_dir
from wayfarer.sources.tables import read_centres, read_fires, read_pickups, write_table

PICKUP_ZONES = 20
PICKUP_SEED = 1
RUSH_ZONES = (0, 1, 4, 9, 10, 11, 15, 16)
MORNING_HOURS = (6, 7, 8, 9)
EVENING_HOURS = (16, 17, 18, 19)

FIRE_ZONES = 400
FIRE_ITERATIONS = 5
FIRE_SEED = 1
FIRE_SPLIT_SEED = 5043
FIRE_TRAIN_SHARE = 0.7
PROBE = (42.3, -112.2)


# Saved zones ---------------------------------------------------------------------------

def _saved_zones(spark: SparkSession, folder: str):
    return geo.centres_list(read_centres(spark, folder))


def nearest_zone(spark: SparkSession, folder: str) -> DataFrame:
    return geo.assign_nearest(read_pickups(spark, folder), _saved_zones(spark, folder))


def pickups_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    assigned = geo.assign_nearest(read_pickups(spark, folder), _saved_zones(spark, folder), keep_centre=False)
    return geo.zone_counts(assigned)


def pickups_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return geo.zoned_by_hour(read_pickups(spark, folder), _saved_zones(spark, folder))


def top_hour_zones(spark: SparkSession, folder: str) -> DataFrame:
    assigned = geo.assign_nearest(read_pickups(spark, folder), _saved_zones(spark, folder), keep_centre=False)
    return geo.top_hour_zones(assigned, k=5)


def morning_rush_zones(spark: SparkSession, folder: str) -> DataFrame:
    assigned = geo.assign_nearest(read_pickups(spark, folder), _saved_zones(spark, folder), keep_centre=False)
    return geo.rush_zones(assigned, RUSH_ZONES, MORNING_HOURS)


def evening_rush_zones(spark: SparkSession, folder: str) -> DataFrame:
    assigned = geo.assign_nearest(read_pickups(spark, folder), _saved_zones(spark, folder), keep_centre=False)
    return geo.rush_zones(assigned, RUSH_ZONES, EVENING_HOURS)


FORECAST_FROM = datetime(2026, 4, 24)


def pickup_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected pickups of each saved zone and hour of a week, from the weeks before, beside what happened."""
    assigned = geo.assign_nearest(read_pickups(spark, folder), _saved_zones(spark, folder), keep_centre=False)
    return geo.demand_forecast(geo.hourly_demand(assigned), read_centres(spark, folder), FORECAST_FROM)


# Fitted pickup zones -------------------------------------------------------------------

def pickup_model(spark: SparkSession, pickups: DataFrame, zones: int = PICKUP_ZONES):
    return fitted(pickups.select("lat", "lon"), ("pickup-zones", zones, PICKUP_SEED),
                  lambda: km.fit_kmeans(pickups, k=zones, seed=PICKUP_SEED))


def cluster_pickups(spark: SparkSession, folder: str) -> DataFrame:
    pickups = read_pickups(spark, folder)
    model = pickup_model(spark, pickups)
    return km.cluster_summary(pickups, km.centres_of(model), spark)


def save_and_reload(spark: SparkSession, model, name: str):
    path = f"{run_dir(spark, name)}/model"
    km.save_model(model, path)
    return km.load_model(path)


def pickup_cluster_centres(spark: SparkSession, folder: str) -> DataFrame:
    model = pickup_model(spark, read_pickups(spark, folder))
    loaded = save_and_reload(spark, model, "pickup-zones")
    return km.centres_frame(spark, km.centres_of(loaded))


def pickup_cluster_assignments(spark: SparkSession, folder: str) -> DataFrame:
    pickups = read_pickups(spark, folder)
    model = pickup_model(spark, pickups)
    return geo.assign_nearest(pickups, km.centres_of(model), keep_centre=False)


def zone_clustering(spark: SparkSession, pickups: DataFrame, out: str) -> DataFrame:
    """Fit the pickup zones, save the model, and write demand reports below ``out``.

    The clustered rows are assigned once and kept for the run; the per-zone,
    per-hour, top hour-zone and rush reports all aggregate that one assignment.
    """
    model = pickup_model(spark, pickups)
    km.save_model(model, f"{out}/model")
    centres = km.centres_of(model)
    assigned = geo.assign_nearest(pickups, centres, keep_centre=False).persist()
    try:
        write_table(geo.zone_counts(assigned), f"{out}/pickups_by_zone")
        zoned = with_nearest(pickups.select("dt", "lat", "lon"), centres)
        write_table(geo.zoned_by_hour_sql(zoned), f"{out}/pickups_by_hour")
        write_table(geo.top_hour_zones(assigned, k=5), f"{out}/top_hour_zones")
        write_table(geo.rush_zones(assigned, RUSH_ZONES, MORNING_HOURS), f"{out}/morning_rush")
        write_table(geo.rush_zones(assigned, RUSH_ZONES, EVENING_HOURS), f"{out}/evening_rush")
        per = km.non_null_key(assigned.groupBy("cid").agg(F.count("*").alias("n")))
        table = km.centres_frame(spark, centres).join(F.broadcast(per), "cid", "left")
        result = table.select("cid", "clat", "clon", F.coalesce("n", F.lit(0)).cast("long").alias("pickups"))
        write_table(result, f"{out}/zones")
    finally:
        assigned.unpersist()
    return spark.read.parquet(f"{out}/zones").orderBy("cid")


# Fire zones ----------------------------------------------------------------------------

def boxed_fires(fires: DataFrame) -> DataFrame:
    return geo.in_box(fires)


def fire_split(fires: DataFrame) -> DataFrame:
    return with_split(boxed_fires(fires), FIRE_TRAIN_SHARE, FIRE_SPLIT_SEED)


def fire_model(spark: SparkSession, fires: DataFrame):
    train = fire_split(fires).filter(F.col("split") == "train")
    return fitted(fires, ("fire-zones", FIRE_ZONES, FIRE_ITERATIONS, FIRE_SEED),
                  lambda: km.fit_kmeans(train, k=FIRE_ZONES, seed=FIRE_SEED, max_iter=FIRE_ITERATIONS))


def fires_in_box(spark: SparkSession, folder: str) -> DataFrame:
    return boxed_fires(read_fires(spark, folder)).select("fire_id", "lat", "lon", "date", "conf", "frp")


def fire_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return fire_split(read_fires(spark, folder)).select("fire_id", "lat", "lon", "split")


def cluster_fires(spark: SparkSession, folder: str) -> DataFrame:
    fires = read_fires(spark, folder)
    model = fire_model(spark, fires)
    train = fire_split(fires).filter(F.col("split") == "train")
    return km.cluster_summary(train, km.centres_of(model), spark)


def fire_detection_zones(spark: SparkSession, folder: str) -> DataFrame:
    fires = read_fires(spark, folder)
    model = fire_model(spark, fires)
    test = fire_split(fires).filter(F.col("split") == "test").select("fire_id", "lat", "lon")
    return geo.assign_nearest(test, km.centres_of(model))


def fire_model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    model = fire_model(spark, read_fires(spark, folder))
    loaded = save_and_reload(spark, model, "fire-zones")
    return km.centres_frame(spark, km.centres_of(loaded))


def probe_lookup(spark: SparkSession, centres, lat: float, lon: float) -> DataFrame:
    """The centre nearest to one probe point, as a one-row table."""
    probe = spark.createDataFrame([(float(lat), float(lon))], "lat double, lon double")
    return geo.assign_nearest(probe, centres).select("cid", "clat", "clon")


def fire_probe_lookup(spark: SparkSession, folder: str) -> DataFrame:
    model = fire_model(spark, read_fires(spark, folder))
    return probe_lookup(spark, km.centres_of(model), *PROBE)


def fire_clustering(spark: SparkSession, fires: DataFrame, out: str) -> DataFrame:
    """Box, split and fit the fire zones; save the model and the probe lookup below ``out``."""
    model = fire_model(spark, fires)
    km.save_model(model, f"{out}/model")
    centres = km.centres_of(model)
    write_table(probe_lookup(spark, centres, *PROBE), f"{out}/probe")
    train = fire_split(fires).filter(F.col("split") == "train")
    summary = km.cluster_summary(train, centres, spark, size_name="detections", with_sse=False)
    write_table(summary, f"{out}/zones")
    return spark.read.parquet(f"{out}/zones").orderBy("cid")


# Model-quality reports ------------------------------------------------------------------

def fire_zone_holdout_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per fitted fire zone: training and held-out detections, and the held-out SSE.

    The fire zones are fitted on 70% of the boxed detections; the other 30% shows
    whether a zone's spread holds on detections it was not fitted to.
    """
    fires = read_fires(spark, folder)
    centres = km.centres_of(fire_model(spark, fires))
    split = fire_split(fires)
    train = km.cluster_summary(split.filter(F.col("split") == "train"), centres, spark,
                               size_name="detections", with_sse=False)
    test = km.cluster_summary(split.filter(F.col("split") == "test"), centres, spark, size_name="holdout")
    return (train.join(test.select("cid", "holdout", F.col("sse").alias("holdout_sse")), "cid")
            .select("cid", "clat", "clon", "detections", "holdout", "holdout_sse").orderBy("cid"))


def pickup_zone_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved zone: the freshly fitted zone most of its pickups fall in, and that share.

    A low share means the saved zone table no longer matches where pickups gather.
    Both assignments are projections; the pair counts are one partial aggregation with
    at most (saved zones x fitted zones) groups, ranked by a window over that small table.
    """
    from pyspark.sql import Window

    from wayfarer.functions.columns import with_nearest

    pickups = read_pickups(spark, folder)
    fitted_centres = km.centres_of(pickup_model(spark, pickups))
    located = pickups.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("lat", "lon")
    saved = with_nearest(located, _saved_zones(spark, folder), names=("saved_cid", "_a", "_b", "_c"))
    both = with_nearest(saved, fitted_centres, names=("fitted_cid", "_d", "_e", "_f"))
    pairs = both.groupBy("saved_cid", "fitted_cid").agg(F.count("*").alias("pickups"))
    per_saved = Window.partitionBy("saved_cid")
    ranked = pairs.withColumn("zone_pickups", F.sum("pickups").over(per_saved)).withColumn(
        "rank", F.row_number().over(per_saved.orderBy(F.col("pickups").desc(), F.col("fitted_cid"))))
    return (ranked.filter(F.col("rank") == 1)
            .select("saved_cid", "fitted_cid", "zone_pickups", "pickups",
                    (F.col("pickups") / F.col("zone_pickups")).alias("share"))
            .orderBy("saved_cid"))


ZONE_COUNTS = (5, 10, 20, 40)


def pickup_zone_count_search(spark: SparkSession, folder: str) -> DataFrame:
    """Centres, spread and separation of the pickup zones for several zone counts.

    More zones always lower the spread; the separation shows where more of them stop helping.
    """
    pickups = read_pickups(spark, folder)
    rows = []
    for k in ZONE_COUNTS:
        centres = km.centres_of(pickup_model(spark, pickups, k))
        rows.append((k, [c[1:] for c in centres], *km.separation(pickups, centres)))
    return spark.createDataFrame(
        rows, "k int, centres array<struct<clat: double, clon: double>>, sse double, silhouette double")
