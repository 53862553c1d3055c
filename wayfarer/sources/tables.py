"""Typed tables stored as Parquet, one folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer import schemas
from wayfarer.session import write_mode


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Parquet keeps its own types."""
    return spark.read.parquet(table_path(folder, name))


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights with the declared 12-column schema applied by name."""
    return spark.read.schema(schemas.FLIGHT_SCHEMA).parquet(table_path(folder, "flights"))


def read_pickups(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.PICKUP_SCHEMA).parquet(table_path(folder, "pickups"))


def read_fires(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.FIRE_SCHEMA).parquet(table_path(folder, "fire_detections"))


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def read_centres(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.CENTRE_SCHEMA).parquet(table_path(folder, "zone_centres"))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(table_path(folder, "pickup_messages"))


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table at ``path``.

    An existing table is replaced only inside a folder this process created; anywhere
    else the write refuses to delete data it did not make.
    """
    df.write.mode(write_mode(path)).parquet(path)
