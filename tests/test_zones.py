"""Zone assignment and demand reports against DuckDB; k-means zones against their laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wayfarer.operators import clustering as km
from wayfarer.operators import geo
from wayfarer.plans import zones as jobs

CASES = [
    (jobs.nearest_zone, geo.NEAREST_ZONE_SQL, False),
    (jobs.pickups_by_zone, geo.PICKUPS_BY_ZONE_SQL, True),
    (jobs.pickups_by_hour, geo.PICKUPS_BY_HOUR_SQL, True),
    (jobs.top_hour_zones, geo.TOP_HOUR_ZONES_SQL, True),
    (jobs.morning_rush_zones, geo.MORNING_RUSH_ZONES_SQL, True),
    (jobs.evening_rush_zones, geo.EVENING_RUSH_ZONES_SQL, True),
    (jobs.fires_in_box, geo.FIRES_IN_BOX_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_against_duckdb(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def test_nearest_ties_and_nulls(spark):
    centres = [(0, 0.0, 0.0), (1, 2.0, 0.0), (2, 10.0, 10.0)]
    pts = spark.createDataFrame([(1.0, 0.0), (None, 1.0), (1.9, 0.0), (0.0, None)], "lat double, lon double")
    got = [tuple(r) for r in geo.assign_nearest(pts, centres).orderBy("lat").collect()]
    assert got == [(1.0, 0.0, 0, 0.0, 0.0), (1.9, 0.0, 1, 2.0, 0.0)]
    assert geo.assign_nearest(pts, []).filter(F.col("cid").isNotNull()).count() == 0


def test_box_edges(spark):
    pts = spark.createDataFrame([(42.0, -115.0), (50.0, -115.0), (45.0, -124.0), (45.0, -110.0),
                                 (45.0, -115.0), (None, -115.0), (42.3, -112.2)], "lat double, lon double")
    assert sorted(r["lat"] for r in geo.in_box(pts).collect()) == [42.3, 45.0]


def test_box_filter_reaches_scan(spark, sf01):
    plan = jobs.fires_in_box(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon), GreaterThan(lat,42.0)" in plan


def test_assignment_has_one_evaluation_and_no_join(spark, sf01):
    plan = jobs.nearest_zone(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") <= 1 and "Join" not in plan and "Exchange" not in plan


def _law_check(spark, points, summary, centres, k):
    rows = summary.collect()
    assert len(rows) == len(centres) <= k
    n = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).count()
    assert sum(r["size"] for r in rows) == n
    assert all(r["sse"] >= 0 for r in rows)
    assigned = geo.assign_nearest(points, centres)
    best = assigned.select(km.distance_to("lat", "lon", "clat", "clon").alias("d")).collect()
    # brute force over the same centres: no centre is strictly nearer than the assigned one
    for r, (lat, lon) in zip(best, points.dropna(subset=["lat", "lon"]).select("lat", "lon").collect()):
        assert all(r["d"] <= (lat - a) * (lat - a) + (lon - b) * (lon - b) for _, a, b in centres)


def test_pickup_zones_laws(spark, sf001):
    pickups = jobs.read_pickups(spark, sf001)
    model = km.fit_kmeans(pickups, k=20, seed=1)
    centres = km.centres_of(model)
    _law_check(spark, pickups, km.cluster_summary(pickups, centres, spark), centres, 20)
    again = km.centres_of(km.fit_kmeans(pickups, k=20, seed=1))
    assert again == centres
    total = sum(r["sse"] for r in km.cluster_summary(pickups, centres, spark).collect())
    saved = geo.centres_list(jobs.read_centres(spark, sf001))
    other = geo.assign_nearest(pickups, saved).select(
        F.sum(km.distance_to("lat", "lon", "clat", "clon"))).first()[0]
    assert total < other


def test_reload_gives_same_centres_and_ids(spark, sf001):
    pickups = jobs.read_pickups(spark, sf001)
    model = km.fit_kmeans(pickups, k=20, seed=1)
    loaded = jobs.save_and_reload(spark, model, "test-zones")
    assert km.centres_of(loaded) == km.centres_of(model)
    a = geo.assign_nearest(pickups, km.centres_of(model), keep_centre=False)
    b = geo.assign_nearest(pickups, km.centres_of(loaded), keep_centre=False)
    assert a.exceptAll(b).count() == 0


def test_fewer_points_than_k(spark):
    pts = spark.createDataFrame([(45.0, -115.0), (45.0, -115.0), (46.0, -116.0), (47.0, -117.0)],
                                "lat double, lon double")
    model = km.fit_kmeans(pts, k=10, seed=1, max_iter=5)
    centres = km.centres_of(model)
    assert 1 <= len(centres) <= 3
    summary = km.cluster_summary(pts, centres, spark).collect()
    assert sum(r["size"] for r in summary) == 4


def test_fire_jobs(spark, sf01):
    split = jobs.fire_train_test_split(spark, sf01)
    boxed = duck(sf01, "SELECT count(*) n FROM fire_detections WHERE lat > 42 AND lat < 50 AND lon > -124 AND lon < -110")["n"][0]
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sum(counts.values()) == boxed
    assert abs(counts["train"] - 0.7 * boxed) <= 4 * (0.21 * boxed) ** 0.5
    assert split.exceptAll(jobs.fire_train_test_split(spark, sf01)).count() == 0
    zones = jobs.cluster_fires(spark, sf01).collect()
    assert len(zones) <= 400 and sum(r["size"] for r in zones) == counts["train"]
    assert all(42 < r["clat"] < 50 and -124 < r["clon"] < -110 for r in zones)
    centres = [(r["cid"], r["clat"], r["clon"]) for r in zones]
    test = jobs.fire_detection_zones(spark, sf01)
    assert test.count() == counts["test"]
    probe = jobs.fire_probe_lookup(spark, sf01).first()
    assert (probe["cid"], probe["clat"], probe["clon"]) == geo.nearest_to_point(centres, 42.3, -112.2)
    loaded = [tuple(r) for r in jobs.fire_model_save_load(spark, sf01).collect()]
    assert loaded == centres


def test_fire_zone_holdout_spread(spark, sf01):
    rows = jobs.fire_zone_holdout_spread(spark, sf01).collect()
    split = {r["split"]: r["count"] for r in jobs.fire_train_test_split(spark, sf01).groupBy("split").count().collect()}
    assert sum(r["detections"] for r in rows) == split["train"]
    assert sum(r["holdout"] for r in rows) == split["test"]
    assert all(r["holdout_sse"] >= 0 for r in rows)


def test_pickup_zone_agreement(spark, sf01):
    rows = jobs.pickup_zone_agreement(spark, sf01).collect()
    n = jobs.read_pickups(spark, sf01).dropna(subset=["lat", "lon"]).count()
    assert sum(r["zone_pickups"] for r in rows) == n
    assert all(0 < r["share"] <= 1 and r["pickups"] <= r["zone_pickups"] for r in rows)
    assert len({r["saved_cid"] for r in rows}) == len(rows)


@pytest.mark.parametrize("k", [20, 65, 400])
def test_nearest_centre_with_ties(spark, k):
    from wayfarer.functions.columns import with_nearest
    centres = [(i, float(i // 2), 1.0) for i in reversed(range(k))]  # every place twice
    points = spark.createDataFrame([(0.4, 1.0), (1.5, 1.0), (float(k), 1.0), (None, 1.0)], "lat double, lon double")
    got = {r["lat"]: (r["cid"], r["clat"]) for r in with_nearest(points, centres).collect()}
    last = (k - 1) // 2
    assert got == {0.4: (0, 0.0), 1.5: (2, 1.0), float(k): (2 * last, float(last)), None: (None, None)}


def test_centres_do_not_depend_on_files_or_order(spark, sf001):
    from wayfarer.operators import clustering as km
    pickups = jobs.read_pickups(spark, sf001)
    one, other = (km.centres_of(km.fit_kmeans(p, k=20, seed=1)) for p in (
        pickups, pickups.repartition(5).orderBy("lon")))
    assert one == other


def test_a_save_takes_the_place_of_an_earlier_one(spark, sf001):
    from wayfarer.operators import clustering as km
    from wayfarer.session import run_dir
    pickups, path = jobs.read_pickups(spark, sf001), f"{run_dir(spark, 'zones')}/model"
    for k in (3, 5):
        km.save_model(km.fit_kmeans(pickups, k=k, seed=1), path)
        assert len(km.load_model(path).clusterCenters()) == k


def test_impossible_clock_times_are_null(spark):
    from wayfarer.functions.columns import wall_clock
    times = ["2026-05-01 08:15:59", "2026-05-01 08:15:60", "2026-05-01 08:15:32\n", "2026-02-30 08:15:32"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(wall_clock("t")).collect()
    assert [r[0] is None for r in rows] == [False, True, True, True]


@pytest.mark.parametrize("spread", ["even", "dense", "one latitude", "equal places"])
def test_centre_index_equals_brute_force(spread):
    from wayfarer.functions.nearest import CentreIndex

    draw = np.random.default_rng(3)
    centres = np.round(draw.uniform(0, 1, (5000, 2)), 2)  # rounded, so that many are equally near
    if spread == "dense":
        centres[:4000] = np.round(draw.normal(0.5, 0.001, (4000, 2)), 5)
    elif spread == "one latitude":
        centres[:, 0] = 0.5
    elif spread == "equal places":
        centres[:] = 0.25
    points = np.concatenate([np.round(draw.uniform(-0.5, 1.5, (500, 2)), 2), centres[:100], [[90.0, -180.0]]])
    far = (points[:, :1] - centres[:, 0]) ** 2 + (points[:, 1:] - centres[:, 1]) ** 2
    found, least = CentreIndex(*centres.T).find(*points.T)
    assert (found == far.argmin(axis=1)).all() and (least == far.min(axis=1)).all()


def test_nearest_of_very_many_centres(spark):
    draw = np.random.default_rng(5)
    centres = [(i, *map(float, c)) for i, c in enumerate(np.round(draw.normal(0, 1, (100_000, 2)), 3))]
    points = np.round(draw.normal(0, 1, (300, 2)), 3)
    rows = spark.createDataFrame([*map(tuple, points.tolist()), (None, 0.0)], "lat double, lon double")
    got = {(r["lat"], r["lon"]): r["cid"] for r in geo.assign_nearest(rows, centres).collect()}
    where = np.array([c[1:] for c in centres])
    assert got == {tuple(p): int(((p[0] - where[:, 0]) ** 2 + (p[1] - where[:, 1]) ** 2).argmin()) for p in points}
