"""Flight profiling: route keys, late departures, column summaries and delay classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.columns import at_least, route_key
from wayfarer.operators.common import top_k


def with_route_key(flights: DataFrame, name: str = "orig_dest") -> DataFrame:
    """Add ``orig_dest`` = origin '_' dest, codes joined exactly as stored."""
    return flights.withColumn(name, route_key("origin", "dest"))


def flight_route_keys(flights: DataFrame) -> DataFrame:
    return with_route_key(flights).select("_id", "origin", "dest", "orig_dest")


def delayed_flights(flights: DataFrame, over: float = 40.0) -> DataFrame:
    """Departures strictly more than ``over`` minutes late, with their route."""
    return (with_route_key(flights).select("orig_dest", "depdelay")
            .filter(F.col("depdelay") > F.lit(float(over))))


def current_records(flights: DataFrame) -> DataFrame:
    """One row for each ``_id``: the version with the greatest departure, then arrival delay, nulls lowest.

    Exact repeats and late corrections of a flight share its ``_id``. The greatest struct is a
    partial aggregate, so a record repeated very often costs one row per task.
    """
    rest = [c for c in flights.columns if c not in ("_id", "depdelay", "arrdelay")]
    newest = flights.groupBy("_id").agg(F.max(F.struct("depdelay", "arrdelay", *rest)).alias("v"))
    return newest.select(*["_id" if c == "_id" else F.col(f"v.{c}").alias(c) for c in flights.columns])


CURRENT_FLIGHT_RECORDS_SQL = """
SELECT _id, dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay, crselapsedtime, dist
FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY depdelay DESC NULLS LAST, arrdelay DESC NULLS LAST,
      dofW DESC NULLS LAST, carrier DESC NULLS LAST, origin DESC NULLS LAST, dest DESC NULLS LAST,
      crsdephour DESC NULLS LAST, crsdeptime DESC NULLS LAST, crsarrtime DESC NULLS LAST,
      crselapsedtime DESC NULLS LAST, dist DESC NULLS LAST) AS version FROM flights)
WHERE version = 1
"""


def top_delayed_routes(flights: DataFrame, over: float = 40.0, k: int = 5) -> DataFrame:
    """The ``k`` routes with the most departures over ``over`` minutes late.

    A partial count per route runs before the shuffle, so a hub that carries a large
    share of the rows costs one small record per task; the top-k is planned as a
    ``TakeOrderedAndProject`` instead of a full sort.
    """
    counts = delayed_flights(flights, over).groupBy("orig_dest").agg(F.count("*").alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("orig_dest").asc_nulls_first()], k)


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, mean, sample stddev, min and max of each column, one row per column.

    One aggregation pass computes all statistics of all columns; the wide result is
    then turned into rows with ``stack``.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__count`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in cols)
    return wide.selectExpr(
        f"stack({len(cols)}, {parts}) AS (field, count, mean, stddev, min, max)")


def delay_bucket(flights: DataFrame, at: float = 15.0, name: str = "delayed") -> DataFrame:
    """Tag each flight 1.0 when ``depdelay >= at``, else 0.0; null delay stays null."""
    return flights.withColumn(name, at_least("depdelay", at))


def class_balance(df: DataFrame, col: str = "delayed") -> DataFrame:
    """Rows per class value, a null class included."""
    return df.groupBy(col).agg(F.count("*").alias("count"))


FLIGHT_ROUTE_KEYS_SQL = """
SELECT _id, origin, dest, origin || '_' || dest AS orig_dest FROM flights
"""

DELAYED_FLIGHTS_SQL = """
SELECT origin || '_' || dest AS orig_dest, depdelay FROM flights WHERE depdelay > 40
"""

TOP_DELAYED_ROUTES_SQL = """
SELECT origin || '_' || dest AS orig_dest, count(*) AS count
FROM flights WHERE depdelay > 40
GROUP BY 1 ORDER BY count DESC, orig_dest ASC NULLS FIRST LIMIT 5
"""

DESCRIBE_FLIGHT_COLUMNS_SQL = """
SELECT 'dist' AS field, count(dist) AS count, avg(dist) AS mean, stddev_samp(dist) AS stddev,
       min(dist) AS min, max(dist) AS max FROM flights
UNION ALL
SELECT 'depdelay', count(depdelay), avg(depdelay), stddev_samp(depdelay), min(depdelay),
       max(depdelay) FROM flights
UNION ALL
SELECT 'arrdelay', count(arrdelay), avg(arrdelay), stddev_samp(arrdelay), min(arrdelay),
       max(arrdelay) FROM flights
UNION ALL
SELECT 'crselapsedtime', count(crselapsedtime), avg(crselapsedtime), stddev_samp(crselapsedtime),
       min(crselapsedtime), max(crselapsedtime) FROM flights
"""

DELAY_BUCKET_SQL = """
SELECT _id, depdelay,
       CASE WHEN depdelay >= 15 THEN 1.0 WHEN depdelay < 15 THEN 0.0 END::DOUBLE AS delayed
FROM flights
"""

DELAY_LABEL_SQL = """
SELECT _id, depdelay,
       CASE WHEN depdelay >= 40 THEN 1.0 WHEN depdelay < 40 THEN 0.0 END::DOUBLE AS label
FROM flights
"""

DELAY_CLASS_BALANCE_SQL = """
SELECT CASE WHEN depdelay >= 15 THEN 1.0 WHEN depdelay < 15 THEN 0.0 END::DOUBLE AS delayed,
       count(*) AS count
FROM flights GROUP BY 1
"""
