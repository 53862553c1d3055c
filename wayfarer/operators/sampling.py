"""Seeded per-row sampling and splitting that depends on the rows alone.

Each row draws its own uniform number in [0, 1): a hash of the seed, the row's values and,
among identical rows, its number. The same rows therefore give the same sample whatever
the files, their format, their order or the partitions, and repeated rows still draw
separately.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TWO_63 = float(2 ** 63)

# Hashes of repeated rows that may be held by every task (8 MB).
FEW = 1_000_000


def _numbered(df: DataFrame) -> DataFrame:
    """``df`` with ``_copy``, each row's number among identical rows.

    Rows that occur once, nearly all, stay where they are. The others are found by 8-byte hashes,
    and only they move to be counted. If their hashes are too many to send, all rows move. The
    hashes are counted where they lie: a limit would first bring those of all tasks into one.
    """
    same = Window.partitionBy(*df.columns).orderBy(F.lit(0))
    each = F.xxhash64(*df.columns)
    again = df.groupBy(each.alias("_hash")).count().filter("count > 1").select("_hash")
    again = again.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count = again.count()
        if not count:
            return df.withColumn("_copy", F.lit(1))
        if count > FEW:
            return df.withColumn("_copy", F.row_number().over(same))
        repeated = F.broadcast(df.sparkSession.createDataFrame(again.toArrow()))
    finally:
        again.unpersist()
    hashed = df.withColumn("_hash", each)
    once = hashed.join(repeated, "_hash", "left_anti").select(*df.columns, F.lit(1).alias("_copy"))
    several = hashed.join(repeated, "_hash", "left_semi").select(*df.columns)
    return once.unionByName(several.withColumn("_copy", F.row_number().over(same)))


def with_draws(df: DataFrame, **seeds: int) -> DataFrame:
    """Add a uniform number for each ``name=seed``; equal rows draw separately."""
    return _numbered(df).withColumns({
        name: (F.xxhash64(F.lit(int(seed)), "_copy", *df.columns).cast("double") + F.lit(_TWO_63))
        / F.lit(2.0 * _TWO_63) for name, seed in seeds.items()}).drop("_copy")


def stratified_sample(df: DataFrame, col: str, fractions: Mapping[float, float], seed: int | None = None,
                      draw: str | None = None) -> DataFrame:
    """Keep each row of class ``c`` with probability ``fractions[c]``; unlisted classes drop out.

    ``draw`` names a column that already holds each row's uniform number; otherwise one is
    drawn here from ``seed``.
    """
    drawn = df if draw else with_draws(df, _draw=seed)
    u = F.col(draw or "_draw")
    keep = F.lit(False)
    for value, frac in fractions.items():
        keep = keep | ((F.col(col) == F.lit(value)) & (u < F.lit(float(frac))))
    return drawn.filter(keep).drop("_draw")


def with_split(df: DataFrame, train: float, seed: int | None = None, name: str = "split",
               draw: str | None = None) -> DataFrame:
    """Tag each row 'train' with probability ``train``, else 'test', independently."""
    drawn = df if draw else with_draws(df, _draw=seed)
    u = F.col(draw or "_draw")
    return drawn.withColumn(name, F.when(u < F.lit(float(train)), F.lit("train")).otherwise(F.lit("test"))).drop("_draw")
