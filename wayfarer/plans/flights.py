"""Flight profiling jobs over a folder holding the ``flights`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import flights as ops
from wayfarer.sources.tables import read_flights

PROFILED_COLUMNS = ["dist", "depdelay", "arrdelay", "crselapsedtime"]


def flight_route_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ops.flight_route_keys(read_flights(spark, folder))


def delayed_flights(spark: SparkSession, folder: str) -> DataFrame:
    return ops.delayed_flights(read_flights(spark, folder), over=40.0)


def top_delayed_routes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_delayed_routes(read_flights(spark, folder), over=40.0, k=5)


def describe_flight_columns(spark: SparkSession, folder: str) -> DataFrame:
    return ops.describe_columns(read_flights(spark, folder), PROFILED_COLUMNS)


def delay_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return ops.delay_bucket(read_flights(spark, folder), at=15.0).select("_id", "depdelay", "delayed")


def delay_label(spark: SparkSession, folder: str) -> DataFrame:
    return (ops.delay_bucket(read_flights(spark, folder), at=40.0, name="label")
            .select("_id", "depdelay", "label"))


def delay_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return ops.class_balance(ops.delay_bucket(read_flights(spark, folder), at=15.0), "delayed")


def current_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated and late-corrected flight records folded into one current row per flight."""
    return ops.current_records(read_flights(spark, folder))
