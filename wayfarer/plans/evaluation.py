"""Metric jobs on a stand-in scored flights table (late label, departure-hour score and rule)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import evaluation as ev
from wayfarer.sources.tables import read_flights


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return ev.stand_in_scores(read_flights(spark, folder))


def area_under_roc_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ev.area_under_roc(_scored(spark, folder), score="score", label="label")


def prediction_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return ev.prediction_ratios(_scored(spark, folder))


def confusion_fractions(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_fractions(_scored(spark, folder), positive=0.0)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.classification_metrics(_scored(spark, folder), positive=0.0)
