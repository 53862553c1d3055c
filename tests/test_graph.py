"""Route-graph operators against DuckDB, the three-airport toy graph and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wayfarer.operators import graph as g
from wayfarer.plans import graph as jobs

CASES = [
    (jobs.flights_to_edges, g.FLIGHTS_TO_EDGES_SQL, False),
    (jobs.long_route_edges, g.LONG_ROUTE_EDGES_SQL, False),
    (jobs.route_triplets, g.ROUTE_TRIPLETS_SQL, False),
    (jobs.longest_routes, g.LONGEST_ROUTES_SQL, True),
    (jobs.avg_delay_by_departure_hour, g.AVG_DELAY_BY_DEPARTURE_HOUR_SQL, True),
    (jobs.avg_delay_by_route, g.AVG_DELAY_BY_ROUTE_SQL, False),
    (jobs.route_graph_validation, g.ROUTE_GRAPH_VALIDATION_SQL, False),
    (jobs.route_graph_counts, g.ROUTE_GRAPH_COUNTS_SQL, False),
    (jobs.airport_in_degrees, g.AIRPORT_IN_DEGREES_SQL, True),
    (jobs.airport_out_degrees, g.AIRPORT_OUT_DEGREES_SQL, True),
    (jobs.airport_degrees, g.AIRPORT_DEGREES_SQL, True),
    (jobs.avg_departure_delay_by_airport, g.AVG_DEPARTURE_DELAY_BY_AIRPORT_SQL, True),
    (jobs.airport_pagerank, g.AIRPORT_PAGERANK_SQL, False),
    (jobs.flight_route_graph_report, g.FLIGHT_ROUTE_GRAPH_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_against_duckdb(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def _toy(spark, extra_edges=(), extra_vertices=()):
    v = spark.createDataFrame([("SFO", "San Francisco"), ("ORD", "Chicago"), ("DFW", "Dallas"),
                               *extra_vertices], "id string, City string")
    e = spark.createDataFrame([("1", "SFO", "ORD", 1800.0, 40.0), ("2", "ORD", "DFW", 800.0, 0.0),
                               ("3", "DFW", "SFO", 1400.0, 10.0), *extra_edges],
                              "id string, src string, dst string, dist double, delay double")
    return g.Graph(v, e)


def test_toy_graph(spark):
    graph = _toy(spark)
    assert g.triplets(graph).count() == 3
    assert g.long_edges(graph.edges).count() == 2
    assert [r["max_dist"] for r in g.longest_routes(graph.edges).collect()] == [1800.0, 1400.0, 800.0]
    assert {r["id"]: r["degree"] for r in g.degrees(graph.edges).collect()} == {"SFO": 2, "ORD": 2, "DFW": 2}
    ranks = {r["id"]: r["pagerank"] for r in g.pagerank(graph, max_iter=3).collect()}
    assert all(abs(x - 1.0) < 1e-12 for x in ranks.values())
    avg = [tuple(r) for r in g.aggregate_to_source(graph).collect()]
    assert avg == [("SFO", 40.0), ("DFW", 10.0), ("ORD", 0.0)]


def test_odd_edges(spark):
    graph = _toy(spark, extra_edges=[("4", "SFO", "SFO", 10.0, 5.0), ("5", "SFO", "ORD", 1800.0, 20.0),
                                     ("6", "SFO", "XXX", 100.0, 99.0), ("7", None, "ORD", 5.0, 1.0)],
                 extra_vertices=[("LAX", "Los Angeles")])
    deg = {r["id"]: r["degree"] for r in g.degrees(graph.edges).collect()}
    assert deg["SFO"] == 2 + 2 + 1 + 1 and deg["XXX"] == 1 and "LAX" not in deg
    assert sum(deg.values()) == 2 * 6 + 1
    assert g.triplets(graph).count() == 5
    bad = sorted(r["id"] for r in g.invalid_edges(graph).collect())
    assert bad == ["6", "7"]
    avg = {r["id"]: r["avgdelay"] for r in g.aggregate_to_source(graph).collect()}
    assert avg["SFO"] == pytest.approx((40.0 + 5.0 + 20.0) / 3)


def test_pagerank_matches_unrolled_iterations(spark, sf01):
    graph = jobs._graph(spark, sf01)
    got = {r["id"]: r["pagerank"] for r in g.pagerank(graph, max_iter=3, checkpoint_every=2).collect()}
    edges = duck(sf01, """
        WITH ids AS (SELECT DISTINCT id FROM airports)
        SELECT origin, dest FROM flights WHERE origin IN (SELECT id FROM ids) AND dest IN (SELECT id FROM ids)""")
    ids = sorted(duck(sf01, "SELECT DISTINCT id FROM airports")["id"])
    out = edges.groupby("origin").size().to_dict()
    rank = {v: 1.0 for v in ids}
    for _ in range(3):
        s = {v: 0.0 for v in ids}
        for o, d in edges.itertuples(index=False):
            s[d] += rank[o] / out[o]
        rank = {v: 0.15 + 0.85 * s[v] for v in ids}
    total = sum(rank.values())
    for v in ids:
        assert got[v] == pytest.approx(rank[v] * len(ids) / total, rel=1e-9)


def test_report_writes_side_reports(spark, sf01):
    from wayfarer.session import run_dir
    out = run_dir(spark, "test-report")
    jobs.route_graph_report(spark, jobs._graph(spark, sf01), out)
    counts = spark.read.parquet(f"{out}/counts").first()
    want = duck(sf01, "SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM airports)) a, (SELECT count(*) FROM flights) f")
    assert (counts["airports"], counts["flights"]) == (want["a"][0], want["f"][0])
    longest = [tuple(r) for r in spark.read.parquet(f"{out}/longest_routes").collect()]
    assert longest == [tuple(r) for r in jobs.longest_routes(spark, sf01).collect()]
    top_in = [tuple(r) for r in spark.read.parquet(f"{out}/top_in_degrees").collect()]
    assert top_in == [tuple(r) for r in jobs.airport_in_degrees(spark, sf01).collect()]
