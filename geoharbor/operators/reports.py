"""Frequency reports and per-city summaries of the analysis table.

All are aggregates with partial (map-side) aggregation, so a dominant
amenity or city is pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoharbor.functions.constants import CITY_ALIASES, KEPT_AMENITIES, UNKNOWN


def rank_amenities(points: DataFrame) -> DataFrame:
    """(amenity, rarity) for every amenity value, null and '' included,
    most frequent first, ties by amenity in code-point order, null last."""
    return (points.groupBy("amenity").agg(F.count(F.lit(1)).alias("rarity"))
            .orderBy(F.desc("rarity"), F.asc_nulls_last("amenity")))


def rank_cities(rows: DataFrame, city_col: str = "city") -> DataFrame:
    """(city, popularity) of analysis rows, most first, ties by name."""
    return (rows.groupBy(city_col).agg(F.count(F.lit(1)).alias("popularity"))
            .orderBy(F.desc("popularity"), F.asc(city_col)))


def alias_series(city, aliases: dict[str, str] = CITY_ALIASES):
    """The merged city name: an alias spelling maps to its city, any other
    spelling stays as written."""
    if not aliases:
        return city
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, city), city)


def merged_city_report(enriched: DataFrame, aliases: dict[str, str] = CITY_ALIASES) -> DataFrame:
    """(series, popularity) after merging alias spellings, most first."""
    return rank_cities(
        enriched.select(alias_series(F.col("city"), aliases).alias("series")), "series")


def city_amenity_matrix(enriched: DataFrame) -> DataFrame:
    """Rows per (city, amenity) and that amenity's share of the city.

    The per-city total is a sum over the already reduced (city, amenity)
    counts, so the window holds at most one row per kept amenity per city.
    """
    counts = enriched.groupBy("city", "amenity").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(_by_city())
    return counts.withColumn("share", F.col("n") / total)


def _by_city():
    from pyspark.sql import Window
    return Window.partitionBy("city")


def city_extents(enriched: DataFrame) -> DataFrame:
    """Row count, bounding box and mean position of each city's rows."""
    return enriched.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"),
    )


def amenity_coverage(points: DataFrame, cities: DataFrame,
                     amenities=KEPT_AMENITIES) -> DataFrame:
    """Per kept amenity: raw rows, rows with a known city, rows left unknown
    (coordinates present), and distinct city spellings; every kept amenity
    appears, also without rows.

    ``cities`` is a point-to-city lookup with one row per point.
    """
    rows = points.where(F.col("amenity").isin(list(amenities))).select("lat", "lon", "amenity")
    labelled = rows.join(cities, ["lat", "lon"], "left")
    has_coords = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    known = has_coords & F.col("city").isNotNull() & (F.col("city") != UNKNOWN)
    stats = labelled.groupBy("amenity").agg(
        F.count(F.lit(1)).alias("pois"),
        F.count(F.when(known, 1)).alias("geocoded"),
        F.count(F.when(has_coords & ~F.coalesce(known, F.lit(False)), 1)).alias("unknown"),
        F.count_distinct(F.when(known, F.col("city"))).alias("cities"),
    )
    spark = points.sparkSession
    kept = spark.createDataFrame([(a,) for a in amenities], "amenity string")
    return (kept.join(stats, "amenity", "left")
            .select("amenity",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("pois", "geocoded", "unknown", "cities")]))
