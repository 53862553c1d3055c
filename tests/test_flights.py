"""Flight profiling operators against DuckDB and hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wayfarer.operators import flights as ops
from wayfarer.plans import flights as jobs
from wayfarer.sources.tables import read_flights
from wayfarer.schemas import FLIGHT_SCHEMA

CASES = [
    (jobs.flight_route_keys, ops.FLIGHT_ROUTE_KEYS_SQL, False),
    (jobs.delayed_flights, ops.DELAYED_FLIGHTS_SQL, False),
    (jobs.top_delayed_routes, ops.TOP_DELAYED_ROUTES_SQL, True),
    (jobs.describe_flight_columns, ops.DESCRIBE_FLIGHT_COLUMNS_SQL, False),
    (jobs.current_flight_records, ops.CURRENT_FLIGHT_RECORDS_SQL, False),
    (jobs.delay_bucket, ops.DELAY_BUCKET_SQL, False),
    (jobs.delay_label, ops.DELAY_LABEL_SQL, False),
    (jobs.delay_class_balance, ops.DELAY_CLASS_BALANCE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_against_duckdb(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def _flights(spark, rows):
    base = dict(_id="x", dofW=1, carrier="AA", origin="AAA", dest="BBB", crsdephour=8,
                crsdeptime=800.0, depdelay=0.0, crsarrtime=1000.0, arrdelay=0.0,
                crselapsedtime=120.0, dist=500.0)
    return spark.createDataFrame([{**base, **r} for r in rows], FLIGHT_SCHEMA)


def test_thresholds_are_distinct(spark):
    df = _flights(spark, [dict(_id=str(i), depdelay=d) for i, d in
                          enumerate([-1.0, 0.0, 14.9, 15.0, 40.0, 40.1, None])])
    bucket = {r["_id"]: r["delayed"] for r in ops.delay_bucket(df).collect()}
    label = {r["_id"]: r["label"] for r in ops.delay_bucket(df, 40.0, "label").collect()}
    assert [bucket[str(i)] for i in range(7)] == [0.0, 0.0, 0.0, 1.0, 1.0, 1.0, None]
    assert [label[str(i)] for i in range(7)] == [0.0, 0.0, 0.0, 0.0, 1.0, 1.0, None]
    assert sorted(r["depdelay"] for r in ops.delayed_flights(df).collect()) == [40.1]


def test_route_key_null_end_forms_one_group(spark):
    df = _flights(spark, [dict(origin=None, depdelay=50.0), dict(dest=None, depdelay=60.0),
                          dict(depdelay=70.0), dict(origin="aaa", depdelay=41.0)])
    got = [tuple(r) for r in ops.top_delayed_routes(df).collect()]
    assert got == [(None, 2), ("AAA_BBB", 1), ("aaa_BBB", 1)]


def test_top_k_tie_across_cut(spark):
    rows = [dict(origin=o, depdelay=50.0) for o in ["C", "B", "A", "D"]]
    got = [r["orig_dest"] for r in ops.top_delayed_routes(_flights(spark, rows), k=2).collect()]
    assert got == ["A_BBB", "B_BBB"]


def test_top_k_plan_avoids_full_sort(spark, sf01):
    plan = jobs.top_delayed_routes(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_describe_small_counts(spark):
    df = _flights(spark, [dict(dist=None, depdelay=None), dict(dist=5.0, depdelay=None)])
    got = {r["field"]: r for r in ops.describe_columns(df, ["dist", "depdelay"]).collect()}
    assert got["dist"]["count"] == 1 and got["dist"]["stddev"] is None and got["dist"]["mean"] == 5.0
    assert got["depdelay"]["count"] == 0 and got["depdelay"]["mean"] is None
    assert got["depdelay"]["min"] is None
