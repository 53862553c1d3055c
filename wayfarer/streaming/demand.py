"""A running count of distinct keyed pickups per hour and zone.

A key's version can change when a later message reuses its record number, moving the
pickup to another hour. Spark's state store (RocksDB, so that state may outgrow memory)
holds each key's newest version, a running maximum. Every micro-batch writes the versions of the
keys it touched, idempotently, and the count of an (hour, zone) is taken from the newest
version of each key. No watermark drops late messages: a message is counted however late it
arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.columns import hour_start
from wayfarer.streaming import decode, store
from wayfarer.streaming.enrichment import start_batches

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def newest(versions: DataFrame) -> DataFrame:
    """Each ``_id`` with the hour and zone of its version of greatest ``(timestamp, partition, offset)``."""
    version = F.struct(*store.VERSION, "window_start", "cid")
    return versions.groupBy("_id").agg(F.max(version).alias("v")).select("_id", "v.*")


def start_demand(spark: SparkSession, messages: DataFrame, centres: Sequence[tuple[int, float, float]],
                 out: str, available_now: bool = False) -> StreamingQuery:
    """Maintain each key's newest hour and zone in the keyed pickup stream below ``out``."""
    parsed = decode.parse(messages)
    scored = decode.row_keys(decode.score(decode.accepted(parsed), centres))
    versions = scored.select("_id", *store.VERSION, hour_start("dt").alias("window_start"), "cid")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, out, batch_id, "versions")

    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)  # a query keeps the settings it starts with
    try:
        return start_batches(newest(versions), each_batch, store.checkpoint_of(out), available_now, "update")
    finally:
        spark.conf.set(_STATE_STORE, before)


def demand(spark: SparkSession, out: str) -> DataFrame:
    """``window_start, cid, pickups``: the current count of each (hour, zone) with at least one."""
    current = newest(store.batches(spark, out, "versions")).filter(F.col("window_start").isNotNull())
    return current.groupBy("window_start", "cid").agg(F.count("*").alias("pickups"))


def demand_of_table(latest: DataFrame) -> DataFrame:
    """The same count computed from a keyed table's latest versions (the batch form)."""
    return (latest.filter(F.col("dt").isNotNull()).groupBy(hour_start("dt").alias("window_start"), "cid")
            .agg(F.countDistinct("_id").alias("pickups")))
