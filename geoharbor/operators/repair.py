"""Repair raw points before other jobs match them exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoharbor.operators.quality import POINT_COLUMNS

# White space of any Unicode kind.
OUTER_SPACE, SPACES = r"(?U)^\s+|\s+$", r"(?U)\s+"


def amenity_parts(amenity: Column) -> Column:
    """The different amenities that a value names: split at ';', lower-cased, without outer
    white space, inner white space as one '_'; empty parts are left out."""
    parts = F.transform(F.split(amenity, ";"), lambda part: F.regexp_replace(
        F.regexp_replace(F.lower(part), OUTER_SPACE, ""), SPACES, "_"))
    return F.array_distinct(F.filter(parts, lambda part: part != ""))


def repair_points(points: DataFrame, boundaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired rows, rejected rows) of raw points.

    Coordinates that lie in the area (the box around all boundary rings) only when exchanged
    are exchanged, and a row that names several amenities becomes one row for each. Equal
    repaired rows (null equal to null, tags compared as sets) are merged; ``source_rows``
    counts the raw rows behind them. Rejected rows are unchanged, with a ``reason``:
    ``no_coordinates``, ``outside_area`` or ``no_amenity``.
    """
    south, north, west, east = boundaries.agg(
        F.min(F.array_min("ring_lat")), F.max(F.array_max("ring_lat")),
        F.min(F.array_min("ring_lon")), F.max(F.array_max("ring_lon"))).first()

    def inside(lat: Column, lon: Column) -> Column:
        return F.coalesce(lat.between(south, north) & lon.between(west, east), F.lit(False))

    lat, lon = F.col("lat"), F.col("lon")
    kept, swapped = inside(lat, lon), inside(lon, lat)
    parts = amenity_parts(F.col("amenity"))
    reason = (F.when(lat.isNull() | lon.isNull(), "no_coordinates").when(~kept & ~swapped, "outside_area")
              .when(F.coalesce(F.size(parts), F.lit(0)) <= 0, "no_amenity"))
    rows = points.select(*POINT_COLUMNS, reason.alias("reason"))
    good = (rows.where(F.col("reason").isNull())
            .select(F.when(kept, lat).otherwise(lon).alias("lat"), F.when(kept, lon).otherwise(lat).alias("lon"), "timestamp",
                    F.explode(parts).alias("amenity"), "name", F.array_sort(F.map_entries("tags")).alias("_tags")))
    keys = ["lat", "lon", "timestamp", "amenity", "name"]
    repaired = (good.groupBy(*keys, "_tags").agg(F.count(F.lit(1)).alias("source_rows"))
                .select(*keys, F.map_from_entries("_tags").alias("tags"), "source_rows"))
    return repaired, rows.where(F.col("reason").isNotNull())
