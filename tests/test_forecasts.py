"""Demand forecasts, zone separation, threshold curves and sampling against brute force on small rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.operators import clustering as km
from wayfarer.operators import geo
from wayfarer.operators.sampling import with_draws
from wayfarer.plans import delay_model, zones
from wayfarer.plans.models import content
from wayfarer.schemas import CENTRE_SCHEMA, PICKUP_SCHEMA
from wayfarer.sources.tables import read_flights, read_pickups

MONDAY = datetime(2026, 4, 20)


def _forecast(spark, pickups, days=2):
    centres = [(0, 40.0, -75.0), (1, 41.0, -75.0)]
    rows = spark.createDataFrame(pickups, PICKUP_SCHEMA)
    demand = geo.hourly_demand(geo.assign_nearest(rows, centres, keep_centre=False))
    got = geo.demand_forecast(demand, spark.createDataFrame(centres, CENTRE_SCHEMA), MONDAY, days).collect()
    return {(r["window_start"], r["cid"]): (r["pickups"], r["forecast"]) for r in got}


def test_forecast_from_the_past_only(spark):
    # Two weeks: each day one pickup at 8 in zone 0, and a second one on Mondays.
    past = [(MONDAY - timedelta(days=d) + timedelta(hours=8, minutes=m), 40.0, -75.0, "B")
            for d in range(1, 15) for m in ([0, 1] if d % 7 == 0 else [0])]
    later = [(MONDAY + timedelta(hours=8), 40.0, -75.0, "B"), (MONDAY + timedelta(hours=9), 41.0, -75.0, None)]
    odd = [(None, 40.0, -75.0, "B"), (MONDAY - timedelta(days=1), None, -75.0, "B")]
    got = _forecast(spark, past + later + odd)
    assert len(got) == 2 * 48
    mean = 16 / 14
    assert got[MONDAY + timedelta(hours=8), 0] == (1, pytest.approx(mean * 2 / mean))
    assert got[MONDAY + timedelta(days=1, hours=8), 0] == (0, pytest.approx(mean / mean))
    assert got[MONDAY + timedelta(hours=9), 1] == (1, 0.0)
    without = _forecast(spark, past + odd)
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in without.items()}
    assert set(_forecast(spark, later).values()) == {(0, 0.0), (1, 0.0)}


def test_forecast_beats_a_constant(spark, sf01):
    rows = zones.pickup_demand_forecast(spark, sf01).collect()
    past = read_pickups(spark, sf01).dropna(subset=["dt", "lat", "lon"]).filter("dt < '2026-04-24'").count()
    constant = past / (20 * 24 * 23)
    assert len(rows) == 20 * 168 and all(r["forecast"] >= 0 for r in rows)
    assert sum((r["forecast"] - r["pickups"]) ** 2 for r in rows) <= 0.5 * sum(
        (constant - r["pickups"]) ** 2 for r in rows)


def _silhouette(points, zone):
    far = ((points[:, None] - points) ** 2).sum(axis=2)
    scores = []
    for i, z in enumerate(zone):
        own = (zone == z) & (np.arange(len(zone)) != i)
        if not own.any():
            scores.append(0)
            continue
        a, b = far[i, own].mean(), min(far[i, zone == other].mean() for other in set(zone) - {z})
        scores.append((b - a) / max(a, b))
    return np.mean(scores)


@pytest.mark.parametrize("k", [5, 10, 20, 40])
def test_separation_equals_all_pairs(spark, k):
    draw = np.random.default_rng(k)
    points = np.round(np.concatenate([draw.normal((40, -75), 0.2, (300, 2)), [[0, 0]] * 3, [[60, 60]]]), 2)
    centres = [(i, *map(float, c)) for i, c in enumerate(points[-k:])]
    rows = spark.createDataFrame([*map(tuple, points.tolist()), (None, 1.0)], "lat double, lon double")
    sse, silhouette = km.separation(rows, centres)
    far = ((points[:, None] - np.array([c[1:] for c in centres])) ** 2).sum(axis=2)
    assert sse == pytest.approx(far.min(axis=1).sum())
    assert silhouette == pytest.approx(_silhouette(points, far.argmin(axis=1)), abs=1e-9)


def test_separation_of_one_zone(spark):
    rows = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0)], "lat double, lon double")
    assert km.separation(rows, [(0, 1.5, 1.0)]) == (0.5, None)
    assert km.separation(rows.limit(0), [(0, 1.5, 1.0)]) == (0.0, None)


def test_threshold_curve(spark):
    rows = [(0.05, 0.0), (0.3, 1.0), (0.3, 0.0), (0.95, 1.0)]
    got = delay_model.threshold_curve(spark.createDataFrame(rows, "probability double, label double"), [0, 30, 99])
    assert sorted(map(tuple, got.collect())) == [
        (0, 4, 2, 4, 2, 0.5, 1.0), (30, 4, 2, 3, 2, 2 / 3, 1.0), (99, 4, 2, 0, 0, None, 0.0)]


def test_flight_dates(spark):
    ids = ["A_B_2026-02-28_XX_1", "A_B_2026-02-30_XX_1", "A_B", None, "A_B_2026-2-1_XX_1"]
    days = delay_model.dated(spark.createDataFrame([(i,) for i in ids], "_id string")).collect()
    assert [r["day"] for r in days] == [date(2026, 2, 28), None, None, None, None]


def test_backtest_finds_late_flights(spark, sf01):
    rows = {r["threshold_pct"]: r for r in delay_model.delay_model_backtest(spark, sf01).collect()}
    assert sorted(rows) == list(range(0, 100, 10)) and rows[0]["flagged"] == rows[0]["n_test"]
    assert all(rows[t]["caught"] >= rows[t + 10]["caught"] for t in range(0, 90, 10))
    assert rows[50]["precision"] >= 1.2 * rows[0]["precision"]


def test_draws_depend_on_rows_alone(spark, odd):
    flights = read_flights(spark, odd)

    def draws(rows):
        return sorted((r["u"], str(r["_id"])) for r in with_draws(rows, u=3).select("u", "_id").collect())
    given = draws(flights)
    assert given == draws(flights.repartition(7).orderBy(F.rand(1)))
    assert len({u for u, _ in given}) == len(given) == flights.count() > flights.distinct().count()


def test_only_repeated_rows_move_for_draws(spark, monkeypatch):
    from wayfarer.operators import sampling

    rows = spark.createDataFrame([(i // 2 if i < 6 else i, "x") for i in range(50)], "a int, b string")
    few = sorted(r["u"] for r in with_draws(rows, u=3).collect())
    single = with_draws(rows.distinct(), u=3)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in single
    monkeypatch.setattr(sampling, "FEW", 1)
    assert sorted(r["u"] for r in with_draws(rows, u=3).collect()) == few


def test_very_many_equal_rows_have_a_checksum(spark):
    equal = spark.range(80_000_000).select(F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon"))
    assert content(equal)[0] == 80_000_000 and content(equal) != content(equal.limit(2))
