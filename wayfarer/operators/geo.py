"""Positions: the bounding box, nearest-centre assignment and demand by zone and hour."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.columns import hour_start, inside_box, with_nearest
from wayfarer.operators.common import sql_over_view, top_k

NORTH_WEST_BOX = ((42.0, 50.0), (-124.0, -110.0))


def centres_list(centres: DataFrame) -> list[tuple[int, float, float]]:
    """The ``(cid, clat, clon)`` rows of a centre table, which has one row for each zone of a model."""
    rows = centres.select("cid", "clat", "clon").collect()
    return sorted((int(r[0]), float(r[1]), float(r[2])) for r in rows)


def in_box(df: DataFrame, lat_range=NORTH_WEST_BOX[0], lon_range=NORTH_WEST_BOX[1]) -> DataFrame:
    """Rows strictly inside the box; the four comparisons push down to the Parquet scan."""
    return df.filter(inside_box("lat", "lon", lat_range, lon_range))


def assign_nearest(points: DataFrame, centres: Sequence[tuple[int, float, float]],
                   keep_centre: bool = True) -> DataFrame:
    """Rows with both coordinates, each with the nearest centre's ``cid`` (and ``clat, clon``).

    The centres go with the expression, so assignment is narrow: no join and no shuffle.
    """
    located = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    out = with_nearest(located, centres)
    cols = ["cid", "clat", "clon"] if keep_centre else ["cid"]
    return out.select(*points.columns, *cols)


def zone_counts(assigned: DataFrame) -> DataFrame:
    return (assigned.groupBy("cid").agg(F.count("*").alias("count"))
            .orderBy(F.col("count").desc(), F.col("cid").asc()))


def zoned_by_hour(pickups: DataFrame, centres: Sequence[tuple[int, float, float]]) -> DataFrame:
    """Per hour of ``dt`` over all rows (null hour included): how many rows have a zone."""
    zoned = with_nearest(pickups.select("dt", "lat", "lon"), centres)
    return (zoned.groupBy(F.hour("dt").alias("hr")).agg(F.count("cid").alias("ct"))
            .orderBy(F.col("hr").asc_nulls_first()))


def top_hour_zones(assigned: DataFrame, k: int = 5) -> DataFrame:
    counts = assigned.groupBy(F.hour("dt").alias("hour"), "cid").agg(F.count("*").alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("hour").asc_nulls_first(), F.col("cid").asc()], k)


def zoned_by_hour_sql(zoned: DataFrame, view: str = "pickups_zoned") -> DataFrame:
    """The hourly zoned count asked in SQL over a view of zoned pickups (``cid`` null without a zone)."""
    return sql_over_view(zoned, view, f"""
        SELECT hour(dt) AS hr, count(cid) AS ct FROM {view} GROUP BY hour(dt) ORDER BY hr NULLS FIRST""")


def rush_zones(assigned: DataFrame, zones: Sequence[int], hours: Sequence[int]) -> DataFrame:
    """Pickups per (hour, zone) for the chosen zones and hours, by hour then zone."""
    hr = F.hour("dt")
    return (assigned.filter(F.col("dt").isNotNull() & hr.isin(list(hours)) & F.col("cid").isin(list(zones)))
            .groupBy(hr.alias("hr"), "cid").agg(F.count("*").alias("ct"))
            .orderBy("hr", "cid"))


def hourly_demand(assigned: DataFrame) -> DataFrame:
    """``window_start, cid, pickups`` of every hour and zone with pickups."""
    return (assigned.filter(F.col("dt").isNotNull()).groupBy(hour_start("dt").alias("window_start"), "cid")
            .agg(F.count("*").alias("pickups")))


def demand_forecast(demand: DataFrame, zones: DataFrame, start: datetime, days: int = 7) -> DataFrame:
    """``window_start, cid, pickups, forecast`` of every zone and hour of the ``days`` from ``start`` on.

    The forecast is the zone's mean at that hour of the day times how busy that day of the week is in all
    zones, both from the days before ``start``. Days without pickups count as empty ones. All
    tables here have a row for each zone and hour at most.
    """
    first = F.lit(start).cast("timestamp_ntz")
    day = F.to_date("window_start")
    past = demand.filter(F.col("window_start") < first)
    began = past.agg(F.min(day)).first()[0]
    length = (start.date() - began).days if began else 0
    weekdays = Counter((began + timedelta(i)).isoweekday() % 7 + 1 for i in range(length))
    total = past.agg(F.sum("pickups")).first()[0] or 0
    hours = past.groupBy("cid", F.hour("window_start").alias("hour")).agg((F.sum("pickups") / length).alias("mean")) \
        if length else past.select("cid", F.lit(0).alias("hour"), F.lit(0.0).alias("mean"))
    by_day = {r[0]: r[1] for r in past.groupBy(F.dayofweek("window_start")).agg(F.sum("pickups")).collect()}
    busy = [F.lit(by_day.get(d, 0) / weekdays[d] / (total / length) if weekdays[d] and total else 1.0)
            for d in range(1, 8)]
    grid = zones.select("cid", F.explode(F.sequence(
        first, first + F.expr(f"INTERVAL {24 * days - 1} HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("window_start"))
    return (grid.withColumn("hour", F.hour("window_start"))
            .join(demand, ["window_start", "cid"], "left").join(hours, ["cid", "hour"], "left")
            .select("window_start", "cid", F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"),
                    (F.coalesce("mean", F.lit(0.0)) * F.array(*busy)[F.dayofweek("window_start") - 1]).alias("forecast")))


def nearest_to_point(centres: Sequence[tuple[int, float, float]], lat: float, lon: float):
    """The centre nearest to one probe point, ties to the smaller id (plain arithmetic)."""
    best = min(centres, key=lambda c: ((lat - c[1]) * (lat - c[1]) + (lon - c[2]) * (lon - c[2]), c[0]))
    return best


_NEAREST = """(SELECT c.cid FROM zone_centres c
  ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.cid LIMIT 1)"""

_ASSIGNED = f"""WITH a AS (SELECT p.*, {_NEAREST} AS cid FROM pickups p
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL)"""

NEAREST_ZONE_SQL = f"""{_ASSIGNED}
SELECT a.dt, a.lat, a.lon, a.base, a.cid, c.clat, c.clon FROM a JOIN zone_centres c USING (cid)
"""

PICKUPS_BY_ZONE_SQL = f"""{_ASSIGNED}
SELECT cid, count(*) AS count FROM a GROUP BY 1 ORDER BY count DESC, cid
"""

PICKUPS_BY_HOUR_SQL = f"""
WITH a AS (SELECT p.dt, CASE WHEN p.lat IS NOT NULL AND p.lon IS NOT NULL THEN {_NEAREST} END AS cid
           FROM pickups p)
SELECT CAST(hour(dt) AS INTEGER) AS hr, count(cid) AS ct FROM a GROUP BY 1 ORDER BY hr NULLS FIRST
"""

TOP_HOUR_ZONES_SQL = f"""{_ASSIGNED}
SELECT CAST(hour(dt) AS INTEGER) AS hour, cid, count(*) AS count FROM a GROUP BY 1, 2
ORDER BY count DESC, hour ASC NULLS FIRST, cid LIMIT 5
"""


def _rush_sql(hours: str) -> str:
    return f"""{_ASSIGNED}
SELECT CAST(hour(dt) AS INTEGER) AS hr, cid, count(*) AS ct FROM a
WHERE dt IS NOT NULL AND hour(dt) IN ({hours}) AND cid IN (0, 1, 4, 9, 10, 11, 15, 16)
GROUP BY 1, 2 ORDER BY hr, cid
"""


MORNING_RUSH_ZONES_SQL = _rush_sql("6, 7, 8, 9")
EVENING_RUSH_ZONES_SQL = _rush_sql("16, 17, 18, 19")

FIRES_IN_BOX_SQL = """
SELECT fire_id, lat, lon, date, conf, frp FROM fire_detections
WHERE lat > 42 AND lat < 50 AND lon > -124 AND lon < -110
"""
