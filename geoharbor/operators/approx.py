"""Approximate summaries for extracts too large to summarise exactly in time.

Each keeps memory bounded per task and per group: partial counters for
frequency counts, HyperLogLog++ sketches for distinct counts and
Greenwald-Khanna summaries for medians.
"""

from __future__ import annotations



from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_amenity_counts(points: DataFrame) -> DataFrame:
    """(amenity, rarity_estimate) over all rows, most first.

    Each task keeps one counter per value it has seen and spills when there
    are too many, so memory is bounded without leaving out any row.
    """
    return (points.groupBy("amenity").agg(F.count(F.lit(1)).alias("rarity_estimate"))
            .orderBy(F.desc("rarity_estimate"), F.asc_nulls_last("amenity")))


def approx_distinct_points(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(city, rows, points_estimate): exact rows, HyperLogLog++ estimate of
    distinct (lat, lon) per city (relative standard deviation ``rsd``)."""
    return enriched.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.xxhash64("lat", "lon"), rsd).alias("points_estimate"))


def approx_city_centres(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(city, n, median_lat, median_lon): approximate medians whose rank is
    within ``n / accuracy`` of the middle, each a value of the city's rows."""
    return enriched.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lat", 0.5, accuracy).alias("median_lat"),
        F.percentile_approx("lon", 0.5, accuracy).alias("median_lon"))


