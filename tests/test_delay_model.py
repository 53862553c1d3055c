"""Rebalancing, splitting, category indexes, feature vectors and the tuned delay forest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from wayfarer.plans import delay_model as jobs


def test_sample_and_split_bounds(spark, sf01):
    flights = jobs.read_flights(spark, sf01)
    sample = jobs.stratified_delay_sample(spark, sf01)
    counts = {r["delayed"]: r["count"] for r in jobs.sampled_class_balance(spark, sf01).collect()}
    n_delayed = flights.filter(F.col("depdelay") >= 15).count()
    n_other = flights.filter(F.col("depdelay") < 15).count()
    assert counts[1.0] == n_delayed
    assert abs(counts[0.0] - 0.13 * n_other) <= 4 * (0.13 * 0.87 * n_other) ** 0.5
    assert sample.exceptAll(flights.withColumn("delayed", F.lit(0.0))
                            .unionByName(flights.withColumn("delayed", F.lit(1.0)))).count() == 0
    assert sample.exceptAll(jobs.stratified_delay_sample(spark, sf01)).count() == 0
    split = jobs.delay_train_test_split(spark, sf01)
    s = sample.count()
    train = split.filter(F.col("split") == "train").count()
    assert split.count() == s and abs(train - 0.7 * s) <= 4 * (0.21 * s) ** 0.5


def test_sample_does_not_depend_on_files_or_order(spark, sf01):
    flights = jobs.read_flights(spark, sf01)
    one = jobs.split_sample(flights).select("_id", "depdelay", "split")
    other = jobs.split_sample(flights.repartition(7).orderBy("dist")).select("_id", "depdelay", "split")
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_tuned_forest_laws(spark, sf001):
    search = jobs.tuned_search(spark, sf001)
    rows = search.rows()
    assert len(rows) in (12, 24)
    assert all(0.0 <= r[4] <= 1.0 for r in rows)
    best = jobs.best_forest_params(spark, sf001).first()
    assert best["avg_auc"] == max(r[4] for r in rows)
    imp = jobs.forest_feature_importances(spark, sf001).collect()
    assert len(imp) == 10 and all(r["importance"] >= 0 for r in imp)
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-6)
    pred = jobs.predict_flight_delays(spark, sf001)
    bad = pred.filter((F.col("probability") < 0) | (F.col("probability") > 1)
                      | ((F.col("probability") > 0.5) != (F.col("prediction") == 1.0))).count()
    assert bad == 0


def test_area_by_carrier(spark, sf01):
    each = jobs.delay_forest_by_carrier(spark, sf01).collect()
    scored = jobs.predict_flight_delays(spark, sf01)
    assert sum(r["n_test"] for r in each) == scored.count()
    pairs = [(r["n_late"] * (r["n_test"] - r["n_late"]), r["auc"]) for r in each if r["auc"] is not None]
    assert sum(w * a for w, a in pairs) / sum(w for w, _ in pairs) >= 0.6
    assert jobs.best_forest_params(spark, sf01).first()["avg_auc"] >= 0.62
