"""Route-graph jobs over a folder holding ``flights`` and ``airports``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import graph as g
from wayfarer.session import run_dir
from wayfarer.sources.tables import read_airports, read_flights, write_table


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return g.flights_to_edges(read_flights(spark, folder))


def _graph(spark: SparkSession, folder: str) -> g.Graph:
    return g.build_graph(read_airports(spark, folder), read_flights(spark, folder))


def flights_to_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _edges(spark, folder)


def long_route_edges(spark: SparkSession, folder: str) -> DataFrame:
    return g.long_edges(_edges(spark, folder), over=1000.0)


def route_triplets(spark: SparkSession, folder: str) -> DataFrame:
    return g.triplets(_graph(spark, folder))


def longest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return g.longest_routes(_edges(spark, folder), k=4)


def avg_delay_by_departure_hour(spark: SparkSession, folder: str) -> DataFrame:
    return g.avg_delay_by_hour(_edges(spark, folder))


def avg_delay_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return g.avg_delay_by_route(_edges(spark, folder))


def route_graph_validation(spark: SparkSession, folder: str) -> DataFrame:
    return g.invalid_edges(_graph(spark, folder))


def route_graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    return g.graph_counts(_graph(spark, folder))


def airport_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return g.in_degrees(_edges(spark, folder), k=3)


def airport_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return g.out_degrees(_edges(spark, folder), k=3)


def airport_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return g.degrees(_edges(spark, folder))


def avg_departure_delay_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return g.aggregate_to_source(_graph(spark, folder), "delay", "avgdelay")


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return g.pagerank(_graph(spark, folder), reset=0.15, max_iter=1)


def route_graph_report(spark: SparkSession, graph: g.Graph, out: str) -> DataFrame:
    """Build the graph report, writing the network-wide reports below ``out``.

    Flights are reduced once to a per-route, per-hour summary that is kept for the
    run; counts, longest routes, delay by hour and by route, the top in- and
    out-degree airports and the per-airport table all read that summary.
    """
    from pyspark.sql import functions as F

    summary = g.route_summary(graph.edges).persist()
    try:
        routes = summary.groupBy("src", "dst").agg(
            F.sum("n").alias("n"), F.sum("n_delay").alias("n_delay"),
            F.sum("sum_delay").alias("sum_delay"), F.max("max_dist").alias("max_dist"))
        marks = (graph.vertices.select(F.lit(1).alias("v"), F.lit(0).cast("long").alias("e"))
                 .unionByName(summary.select(F.lit(0).alias("v"), F.col("n").alias("e"))))
        counts = marks.agg(F.sum("v").cast("long").alias("airports"), F.sum("e").cast("long").alias("flights"))
        write_table(counts, f"{out}/counts")
        write_table(g.longest_routes(routes.select("src", "dst", F.col("max_dist").alias("dist")), k=4),
                    f"{out}/longest_routes")
        by_hour = summary.groupBy("crsdephour").agg(
            (F.sum("sum_delay") / F.sum("n_delay")).alias("avg_delay"))
        write_table(by_hour.orderBy(F.col("avg_delay").desc_nulls_last(), "crsdephour"),
                    f"{out}/avg_delay_by_hour")
        write_table(routes.select("src", "dst", (F.col("sum_delay") / F.col("n_delay")).alias("avg_delay"))
                    .orderBy(F.col("avg_delay").desc_nulls_last(), "src", "dst"),
                    f"{out}/avg_delay_by_route")
        inn = routes.filter(F.col("dst").isNotNull()).groupBy(F.col("dst").alias("id")).agg(
            F.sum("n").alias("inDegree"))
        outn = routes.filter(F.col("src").isNotNull()).groupBy(F.col("src").alias("id")).agg(
            F.sum("n").alias("outDegree"))
        write_table(inn.orderBy(F.col("inDegree").desc(), "id").limit(3), f"{out}/top_in_degrees")
        write_table(outn.orderBy(F.col("outDegree").desc(), "id").limit(3), f"{out}/top_out_degrees")
        report = g.airport_report(graph, routes)
        write_table(report, f"{out}/airports")
    finally:
        summary.unpersist()
    return graph.vertices.sparkSession.read.parquet(f"{out}/airports")


def flight_route_graph_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-airport degrees and mean outgoing delay, with the network reports written alongside."""
    return route_graph_report(spark, _graph(spark, folder), run_dir(spark, "route-graph-report"))
