"""Parquet input tables, read by name from a folder with their fixed schemas.

Reading with the declared schema (never the file's own) keeps column types
stable across producers; column pruning and filters still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoharbor.schemas import CITY_BOUNDARIES, GEOCODE_RESPONSES, PHOTOS, POINTS


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (with ``schema`` when given)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def amenity_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "amenity_points", POINTS)


def geocode_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "geocode_responses", GEOCODE_RESPONSES)


def city_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_boundaries", CITY_BOUNDARIES)


def photos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photos", PHOTOS)
