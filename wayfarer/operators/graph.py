"""The flight route graph as two DataFrames: airport vertices and one edge per flight.

Vertices are distinct airport rows (``id`` plus attributes); edges keep every flight,
so parallel edges add weight. Degree counts read only the edges, so an edge whose
other end is null or unknown still counts for its known end; triplets, neighbour
aggregation and PageRank use only edges whose two ends are vertices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.common import top_k
from wayfarer.session import shared_dir


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self):
        if "id" not in self.vertices.columns:
            raise ValueError("vertices need an id column")
        missing = {"src", "dst"} - set(self.edges.columns)
        if missing:
            raise ValueError(f"edges need columns {sorted(missing)}")

    def vertex_ids(self) -> DataFrame:
        return self.vertices.select("id").distinct()


EDGE_RENAMES = {"_id": "id", "origin": "src", "dest": "dst", "depdelay": "delay"}


def flights_to_edges(flights: DataFrame) -> DataFrame:
    """One directed edge per flight: ``_id, origin, dest, depdelay`` become ``id, src, dst, delay``."""
    return flights.withColumnsRenamed(EDGE_RENAMES)


def build_graph(airports: DataFrame, flights: DataFrame) -> Graph:
    """Vertices are the distinct airport rows, so a repeated line counts once."""
    return Graph(airports.distinct(), flights_to_edges(flights))


def long_edges(edges: DataFrame, over: float = 1000.0) -> DataFrame:
    return (edges.filter(F.col("dist") > F.lit(float(over)))
            .select("id", "src", "dst", "dist", "delay"))


def graph_counts(graph: Graph) -> DataFrame:
    """One row: the numbers of vertices and edges, from a single aggregation over both."""
    marks = (graph.vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e"))
             .unionByName(graph.edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))))
    return marks.agg(F.sum("v").cast("long").alias("airports"), F.sum("e").cast("long").alias("flights"))


def _top(df: DataFrame, value: str, k: int | None) -> DataFrame:
    return top_k(df, [F.col(value).desc(), F.col("id").asc()], k)


def in_degrees(edges: DataFrame, k: int | None = 3) -> DataFrame:
    deg = (edges.filter(F.col("dst").isNotNull()).groupBy(F.col("dst").alias("id"))
           .agg(F.count("*").alias("inDegree")))
    return _top(deg, "inDegree", k)


def out_degrees(edges: DataFrame, k: int | None = 3) -> DataFrame:
    deg = (edges.filter(F.col("src").isNotNull()).groupBy(F.col("src").alias("id"))
           .agg(F.count("*").alias("outDegree")))
    return _top(deg, "outDegree", k)


def degrees(edges: DataFrame, k: int | None = None) -> DataFrame:
    """Edges touching each code; both ends of a self-loop count. One scan, one shuffle."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).filter(F.col("id").isNotNull())
    return _top(ends.groupBy("id").agg(F.count("*").alias("degree")), "degree", k)


def valid_edges(graph: Graph) -> DataFrame:
    """Edges whose two ends are vertex ids; the id set is small and joins by broadcast when it fits."""
    ids = graph.vertex_ids()
    return (graph.edges
            .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))


def invalid_edges(graph: Graph) -> DataFrame:
    """Edges with a null end or an end that is no vertex id."""
    ids = graph.vertex_ids()
    src_ok = ids.select(F.col("id").alias("src"), F.lit(True).alias("src_ok"))
    dst_ok = ids.select(F.col("id").alias("dst"), F.lit(True).alias("dst_ok"))
    marked = graph.edges.join(src_ok, "src", "left").join(dst_ok, "dst", "left")
    return (marked.filter(F.col("src_ok").isNull() | F.col("dst_ok").isNull())
            .select("id", "src", "dst"))


def triplets(graph: Graph, attr: str = "City") -> DataFrame:
    """Each edge with both end vertices; edges with a null or unknown end drop out."""
    v = graph.vertices.select("id", attr)
    src = v.select(F.col("id").alias("src"), F.col("id").alias("src_id"), F.col(attr).alias("src_city"))
    dst = v.select(F.col("id").alias("dst"), F.col("id").alias("dst_id"), F.col(attr).alias("dst_city"))
    return (graph.edges.join(src, "src").join(dst, "dst")
            .select("src_id", "src_city", "id", "delay", "dist", "dst_id", "dst_city"))


def longest_routes(edges: DataFrame, k: int | None = 4) -> DataFrame:
    routes = edges.groupBy("src", "dst").agg(F.max("dist").alias("max_dist"))
    return top_k(routes, [F.col("max_dist").desc_nulls_last(), F.col("src").asc_nulls_first(),
                          F.col("dst").asc_nulls_first()], k)


def avg_delay_by_hour(edges: DataFrame) -> DataFrame:
    return (edges.groupBy("crsdephour").agg(F.avg("delay").alias("avg_delay"))
            .orderBy(F.col("avg_delay").desc_nulls_last(), F.col("crsdephour").asc()))


def avg_delay_by_route(edges: DataFrame) -> DataFrame:
    return (edges.groupBy("src", "dst").agg(F.avg("delay").alias("avg_delay"))
            .orderBy(F.col("avg_delay").desc_nulls_last(), F.col("src").asc(), F.col("dst").asc()))


def aggregate_to_source(graph: Graph, value: str = "delay", name: str = "avgdelay") -> DataFrame:
    """Send each valid edge's ``value`` to its source vertex and average it there."""
    return (valid_edges(graph).groupBy(F.col("src").alias("id")).agg(F.avg(value).alias(name))
            .orderBy(F.col(name).desc_nulls_last(), F.col("id").asc()))


def pagerank(graph: Graph, reset: float = 0.15, max_iter: int = 1,
             checkpoint_every: int = 5) -> DataFrame:
    """Fixed-iteration PageRank over valid edges, parallel edges adding weight.

    Every rank starts at 1.0; an iteration sets ``reset + (1 - reset) * sum(rank(u) /
    out(u))`` over in-edges; finally ranks are scaled to sum to the vertex count.
    Parallel edges are merged into weighted edges before the loop, so each iteration
    shuffles one row per distinct route, not per flight. Lineage is cut every few
    iterations, and the final ranks are checkpointed before they are scaled.
    """
    ids = graph.vertex_ids()
    shared_dir(ids.sparkSession)  # where the ranks are checkpointed
    routes = valid_edges(graph).groupBy("src", "dst").agg(F.count("*").alias("n"))
    out = routes.groupBy("src").agg(F.sum("n").alias("out"))
    weights = routes.join(out, "src").select("src", "dst", (F.col("n") / F.col("out")).alias("w"))
    ranks = ids.withColumn("rank", F.lit(1.0))
    for i in range(max_iter):
        sent = (weights.join(ranks.withColumnRenamed("id", "src"), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("s")))
        ranks = ids.join(sent, "id", "left").select(
            "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("s", F.lit(0.0))).alias("rank"))
        if (i + 1) % checkpoint_every == 0 and i + 1 < max_iter:
            ranks = ranks.checkpoint()
    ranks = ranks.checkpoint()
    total, n = ranks.agg(F.sum("rank"), F.count("*")).first()
    scale = float(n) / total if total else 0.0
    return (ranks.select("id", (F.col("rank") * F.lit(scale)).alias("pagerank"))
            .orderBy(F.col("pagerank").desc(), F.col("id").asc()))


def route_summary(edges: DataFrame) -> DataFrame:
    """Flights pre-aggregated per directed route and departure hour.

    The report job derives every network-wide figure from this small table, so the
    flights are scanned and shuffled once, with map-side partial aggregation.
    """
    return edges.groupBy("src", "dst", "crsdephour").agg(
        F.count("*").alias("n"), F.count("delay").alias("n_delay"),
        F.sum("delay").alias("sum_delay"), F.max("dist").alias("max_dist"))


def airport_report(graph: Graph, summary: DataFrame) -> DataFrame:
    """Per vertex id: in-, out- and total degree and mean delay of edges to known airports."""
    ids = graph.vertex_ids()
    dst_ok = ids.select(F.col("id").alias("dst"), F.lit(True).alias("dst_ok"))
    marked = summary.join(dst_ok, "dst", "left")
    ends = marked.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).cast("long").alias("i"), F.col("n").alias("o"),
                 F.when(F.col("dst_ok"), F.col("sum_delay")).alias("sd"),
                 F.when(F.col("dst_ok"), F.col("n_delay")).alias("nd")),
        F.struct(F.col("dst").alias("id"), F.col("n").alias("i"), F.lit(0).cast("long").alias("o"),
                 F.lit(None).cast("double").alias("sd"), F.lit(None).cast("long").alias("nd")),
    )).alias("e")).select("e.*")
    per = ends.groupBy("id").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"),
                                 F.sum("sd").alias("sd"), F.sum("nd").alias("nd"))
    joined = ids.join(per, "id", "left")
    return joined.select(
        "id", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
        (F.coalesce("in_degree", F.lit(0)) + F.coalesce("out_degree", F.lit(0))).cast("long").alias("degree"),
        F.when(F.col("nd") > 0, F.col("sd") / F.col("nd")).alias("avg_delay"))


FLIGHTS_TO_EDGES_SQL = """
SELECT _id AS id, dofW, carrier, origin AS src, dest AS dst, crsdephour, crsdeptime,
       depdelay AS delay, crsarrtime, arrdelay, crselapsedtime, dist FROM flights
"""

LONG_ROUTE_EDGES_SQL = """
SELECT _id AS id, origin AS src, dest AS dst, dist, depdelay AS delay FROM flights WHERE dist > 1000
"""

ROUTE_TRIPLETS_SQL = """
WITH v AS (SELECT DISTINCT * FROM airports)
SELECT s.id AS src_id, s.City AS src_city, f._id AS id, f.depdelay AS delay, f.dist,
       d.id AS dst_id, d.City AS dst_city
FROM flights f JOIN v s ON f.origin = s.id JOIN v d ON f.dest = d.id
"""

LONGEST_ROUTES_SQL = """
SELECT origin AS src, dest AS dst, max(dist) AS max_dist FROM flights GROUP BY 1, 2
ORDER BY max_dist DESC NULLS LAST, src ASC NULLS FIRST, dst ASC NULLS FIRST LIMIT 4
"""

AVG_DELAY_BY_DEPARTURE_HOUR_SQL = """
SELECT crsdephour, avg(depdelay) AS avg_delay FROM flights GROUP BY 1
ORDER BY avg_delay DESC NULLS LAST, crsdephour
"""

AVG_DELAY_BY_ROUTE_SQL = """
SELECT origin AS src, dest AS dst, avg(depdelay) AS avg_delay FROM flights GROUP BY 1, 2
ORDER BY avg_delay DESC NULLS LAST, src ASC NULLS FIRST, dst ASC NULLS FIRST
"""

ROUTE_GRAPH_VALIDATION_SQL = """
SELECT _id AS id, origin AS src, dest AS dst FROM flights
WHERE origin IS NULL OR dest IS NULL
   OR origin NOT IN (SELECT id FROM airports) OR dest NOT IN (SELECT id FROM airports)
"""

ROUTE_GRAPH_COUNTS_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM airports)) AS airports,
       (SELECT count(*) FROM flights) AS flights
"""

AIRPORT_IN_DEGREES_SQL = """
SELECT dest AS id, count(*) AS inDegree FROM flights WHERE dest IS NOT NULL GROUP BY 1
ORDER BY inDegree DESC, id LIMIT 3
"""

AIRPORT_OUT_DEGREES_SQL = """
SELECT origin AS id, count(*) AS outDegree FROM flights WHERE origin IS NOT NULL GROUP BY 1
ORDER BY outDegree DESC, id LIMIT 3
"""

AIRPORT_DEGREES_SQL = """
SELECT id, count(*) AS degree FROM (
  SELECT origin AS id FROM flights UNION ALL SELECT dest AS id FROM flights
) WHERE id IS NOT NULL GROUP BY 1 ORDER BY degree DESC, id
"""

AVG_DEPARTURE_DELAY_BY_AIRPORT_SQL = """
WITH ids AS (SELECT DISTINCT id FROM airports)
SELECT origin AS id, avg(depdelay) AS avgdelay FROM flights
WHERE origin IN (SELECT id FROM ids) AND dest IN (SELECT id FROM ids)
GROUP BY 1 ORDER BY avgdelay DESC NULLS LAST, id
"""

AIRPORT_PAGERANK_SQL = """
WITH ids AS (SELECT DISTINCT id FROM airports),
e AS (SELECT origin AS src, dest AS dst FROM flights
      WHERE origin IN (SELECT id FROM ids) AND dest IN (SELECT id FROM ids)),
o AS (SELECT src, count(*) AS out FROM e GROUP BY 1),
s AS (SELECT e.dst AS id, sum(1.0 / o.out) AS s FROM e JOIN o USING (src) GROUP BY 1),
r AS (SELECT ids.id, 0.15 + 0.85 * coalesce(s.s, 0.0) AS rank FROM ids LEFT JOIN s USING (id))
SELECT id, rank * (SELECT count(*) FROM r) / (SELECT sum(rank) FROM r) AS pagerank
FROM r ORDER BY pagerank DESC, id
"""

FLIGHT_ROUTE_GRAPH_REPORT_SQL = """
WITH ids AS (SELECT DISTINCT id FROM airports),
o AS (SELECT origin AS id, count(*) AS n FROM flights GROUP BY 1),
i AS (SELECT dest AS id, count(*) AS n FROM flights GROUP BY 1),
d AS (SELECT origin AS id, avg(depdelay) AS a FROM flights
      WHERE dest IN (SELECT id FROM ids) GROUP BY 1)
SELECT ids.id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
       coalesce(i.n, 0) + coalesce(o.n, 0) AS degree, d.a AS avg_delay
FROM ids LEFT JOIN i USING (id) LEFT JOIN o USING (id) LEFT JOIN d USING (id)
"""
