"""Scalar column expressions for flights, positions and message text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.nearest import CentreIndex

# Decimal notation accepted for a coordinate field: optional sign, digits with an
# optional fraction (or a bare fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A pickup time written as 'yyyy-MM-dd HH:mm:ss'.
TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_key(origin: str | Column = "origin", dest: str | Column = "dest") -> Column:
    """``origin_dest``; null when either end is null (``concat`` propagates nulls)."""
    return F.concat(col(origin), F.lit("_"), col(dest))


def at_least(value: str | Column, threshold: float) -> Column:
    """1.0 from ``threshold`` up, 0.0 below it, null for a null value."""
    v = col(value)
    return F.when(v >= F.lit(float(threshold)), F.lit(1.0)).when(v < F.lit(float(threshold)), F.lit(0.0))


def inside_box(lat: str | Column, lon: str | Column,
               lat_range: tuple[float, float], lon_range: tuple[float, float]) -> Column:
    """Strictly inside the box; a null coordinate or a point on an edge is outside."""
    la, lo = col(lat), col(lon)
    return ((la > F.lit(float(lat_range[0]))) & (la < F.lit(float(lat_range[1])))
            & (lo > F.lit(float(lon_range[0]))) & (lo < F.lit(float(lon_range[1]))))


# Distances computed at once, which bounds a task's memory.
DISTANCES = 2_000_000
# From so many centres on they are searched by an index instead of being compared one by one.
MANY = 500


def with_nearest(df: DataFrame, centres: Sequence[tuple[int, float, float]], lat: str = "lat",
                 lon: str = "lon", names: tuple[str, str, str, str] = ("cid", "clat", "clon", "_d2")) -> DataFrame:
    """Add the nearest centre's id, coordinates and squared distance (null without a position).

    Distances are Euclidean in degrees, computed in Arrow blocks of rows by all centres, or from
    :data:`MANY` centres on by those that :class:`CentreIndex` finds near. Ties go to the smaller
    ``cid``: centres are ordered by id and the first least distance wins.
    """
    ordered = sorted(centres)
    kinds = ("int", "double", "double", "double")
    if not ordered:
        return df.withColumns({n: F.lit(None).cast(k) for n, k in zip(names, kinds)})
    ids = np.array([c for c, _, _ in ordered], np.int32)
    clat, clon = (np.array([c[i] for c in ordered], np.float64) for i in (1, 2))
    step = max(1, DISTANCES // len(ids))
    index: CentreIndex | None = None  # made by each worker

    @F.arrow_udf("cid int, clat double, clon double, d2 double")
    def nearest(la: pa.Array, lo: pa.Array) -> pa.Array:
        nonlocal index
        x, y = (c.to_numpy(zero_copy_only=False).astype(np.float64) for c in (la, lo))
        best, least = np.zeros(len(x), np.int64), np.zeros(len(x))
        nowhere = np.isnan(x) | np.isnan(y)
        if len(ids) >= MANY:
            index = index or CentreIndex(clat, clon)
            best[~nowhere], least[~nowhere] = index.find(x[~nowhere], y[~nowhere])
        else:
            for at in range(0, len(x), step):
                dx, dy = x[at:at + step, None] - clat, y[at:at + step, None] - clon
                d2 = dx * dx + dy * dy
                best[at:at + step] = d2.argmin(axis=1)
                least[at:at + step] = d2[np.arange(len(d2)), best[at:at + step]]
        return pa.StructArray.from_arrays(
            [pa.array(v, mask=nowhere) for v in (ids[best], clat[best], clon[best], least)],
            names=["cid", "clat", "clon", "d2"])

    out = df.withColumn("_near", nearest(F.col(lat).cast("double"), F.col(lon).cast("double")))
    return out.withColumns({n: F.col(f"_near.{f}") for n, f in zip(names, ("cid", "clat", "clon", "d2"))}).drop("_near")


def squared_distance(lat: str | Column, lon: str | Column,
                     clat: str | Column, clon: str | Column) -> Column:
    dlat, dlon = col(lat) - col(clat), col(lon) - col(clon)
    return dlat * dlat + dlon * dlon


def utf8_text(value: str | Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col(value).cast("string"))


def strip_space(text: str | Column) -> Column:
    return F.regexp_replace(col(text), r"^\s+|\s+$", "")


def decimal_value(trimmed: str | Column) -> Column:
    """The double value of an already trimmed field written in decimal notation, else null."""
    t = col(trimmed)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def finite(value: str | Column) -> Column:
    """The value itself when it is a finite double, else null."""
    v = col(value)
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def wall_clock(text: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as a timestamp without zone; null if not a calendar time.

    The pattern fixes every field's position, so the parts are plain substrings.
    """
    t = col(text)
    part = [F.substring(t, pos, n).cast("int") for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(t.rlike(TIME_PATTERN), F.try_make_timestamp_ntz(*part))


def hour_start(ts: str | Column) -> Column:
    """The hour a wall-clock time falls in, without any time-zone conversion."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
