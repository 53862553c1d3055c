"""Physical-plan properties of the batch jobs: JVM-side expressions, pruned scans, partial aggregates."""

from __future__ import annotations

import pytest

from wayfarer.plans import flights, graph, zones


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(flights.top_delayed_routes(spark, sf001))
    assert "ReadSchema: struct<origin:string,dest:string,depdelay:double>" in plan
    plan = _plan(zones.top_hour_zones(spark, sf001))
    assert "ReadSchema: struct<dt:timestamp_ntz,lat:double,lon:double>" in plan


def test_counts_are_partial_before_the_shuffle(spark, sf001):
    for job in (flights.top_delayed_routes, graph.airport_degrees, zones.pickups_by_zone):
        plan = _plan(job(spark, sf001))
        assert "partial_count" in plan


def test_small_vertex_side_is_broadcast(spark, sf001):
    plan = _plan(graph.route_triplets(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_zone_summary_assigns_each_row_once(spark, sf001):
    from wayfarer.operators import clustering as km
    pts = spark.createDataFrame([(45.0 + i / 100, -115.0 - i / 100) for i in range(50)], "lat double, lon double")
    for k in (20, 100):
        centres = [(i, 44.0 + i / 50, -116.0 + i / 70) for i in range(k)]
        assert _plan(km.cluster_summary(pts, centres, spark)).count("ArrowEvalPython") == 1
