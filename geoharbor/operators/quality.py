"""Checks of the raw inputs: repeated rows, shared places, odd spellings,
schema breaks and boundary polygon sanity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoharbor.functions.constants import KEPT_AMENITIES

POINT_COLUMNS = ("lat", "lon", "timestamp", "amenity", "name", "tags")


def _tag_entries():
    """Tags as a sorted entry array: maps cannot be grouped, and two maps
    with the same entries in another order are the same tags."""
    return F.array_sort(F.map_entries(F.col("tags")))


def dedupe_points(points: DataFrame) -> DataFrame:
    """One row per distinct raw row (null equals null, tags compared as sets)
    with ``copies``, the number of input rows equal to it."""
    return (points.select("lat", "lon", "timestamp", "amenity", "name",
                          _tag_entries().alias("_tags"))
            .groupBy("lat", "lon", "timestamp", "amenity", "name", "_tags")
            .agg(F.count(F.lit(1)).alias("copies"))
            .select("lat", "lon", "timestamp", "amenity", "name",
                    F.map_from_entries("_tags").alias("tags"), "copies"))


def duplicate_locations(points: DataFrame) -> DataFrame:
    """Places where two or more rows share (lat, lon, amenity).

    ``exact_copies`` is rows minus distinct whole rows. Whole rows are
    reduced first, so the second aggregate sees one row per distinct row.
    """
    distinct_rows = (points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                     .select("lat", "lon", "timestamp", "amenity", "name",
                             _tag_entries().alias("_tags"))
                     .groupBy("lat", "lon", "timestamp", "amenity", "name", "_tags")
                     .agg(F.count(F.lit(1)).alias("copies")))
    return (distinct_rows.groupBy("lat", "lon", "amenity")
            .agg(F.sum("copies").alias("rows"),
                 F.count_distinct("name").alias("distinct_names"),
                 F.count(F.lit(1)).alias("_distinct"))
            .where(F.col("rows") >= 2)
            .select("lat", "lon", "amenity", "rows", "distinct_names",
                    (F.col("rows") - F.col("_distinct")).alias("exact_copies")))


def normalized_amenity(amenity):
    """Amenity with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(amenity, r"^\s+|\s+$", ""))


def amenity_spelling_audit(points: DataFrame, amenities=KEPT_AMENITIES) -> DataFrame:
    """Amenity values exact matching drops silently: empty, compound (';')
    or not in trimmed lower-case form, with row counts and whether the
    normalized value is a kept amenity."""
    counts = (points.where(F.col("amenity").isNotNull())
              .groupBy("amenity").agg(F.count(F.lit(1)).alias("rows")))
    norm = normalized_amenity(F.col("amenity"))
    flagged = ((F.col("amenity") == "") | F.col("amenity").contains(";")
               | (F.col("amenity") != norm))
    return (counts.where(flagged)
            .select("amenity", "rows", norm.alias("normalized"),
                    norm.isin(list(amenities)).alias("matches_kept")))


def schema_violation(df: DataFrame):
    """The first broken rule of a raw row, or null when the row passes.

    Every column except ``name`` is declared non-null; coordinates must lie
    in [-90, 90] and [-180, 180]. An empty map or string is not missing.
    """
    return (F.when(F.col("lat").isNull(), F.lit("missing_lat"))
            .when(F.col("lon").isNull(), F.lit("missing_lon"))
            .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
            .when(F.col("amenity").isNull(), F.lit("missing_amenity"))
            .when(F.col("tags").isNull(), F.lit("missing_tags"))
            .when((F.col("lat") < -90) | (F.col("lat") > 90)
                  | (F.col("lon") < -180) | (F.col("lon") > 180),
                  F.lit("bad_coordinates")))


def with_violation(points: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: their first broken rule, null when they pass."""
    return points.withColumn("reason", schema_violation(points))


def split_valid_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, failing rows with their ``reason``)."""
    checked = with_violation(points)
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    quarantined = checked.where(F.col("reason").isNotNull()).select(
        "lat", "lon", "timestamp", "amenity", "name", "tags", "reason")
    return clean, quarantined
