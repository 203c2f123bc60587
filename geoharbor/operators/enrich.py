"""The analysis table: kept-amenity points with city, rarity and popularity.

* ``rarity`` of an amenity is its row count over the *whole* extract, before
  any filter or join (larger means more common).
* ``popularity`` of a city is its number of analysis rows.

Both measures are small aggregates (one row per kept amenity, one per city)
joined back to the rows. Rarity is restricted to the kept amenities before
the join, so it has at most ``len(amenities)`` rows and is broadcast. The
city counts are computed first and broadcast up to ``MOST_BROADCAST_CITIES``
rows, so the analysis rows are not shuffled by city, of which the largest holds
over a quarter of them. Beyond that the join shuffles and splits skewed cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoharbor.functions.constants import KEPT_AMENITIES, UNKNOWN
from geoharbor.operators.geocode import kept_points, label_points
from geoharbor.operators.repeat import repeat_rows
from geoharbor.session import materialize

ENRICHED_COLUMNS = ("lat", "lon", "city", "rarity", "amenity", "popularity")
MOST_BROADCAST_CITIES = 100_000


def amenity_rarity(points: DataFrame, amenities=None) -> DataFrame:
    """(amenity, rarity): rows per amenity value over the whole extract.

    With ``amenities`` given, only those values are counted; the filter is
    pushed into the scan and bounds the result to ``len(amenities)`` rows.
    """
    rows = points if amenities is None else points.where(
        F.col("amenity").isin(list(amenities)))
    return rows.groupBy("amenity").agg(F.count(F.lit(1)).alias("rarity"))


def city_popularity(rows: DataFrame) -> DataFrame:
    """(city, popularity): analysis rows per exact city spelling."""
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("popularity"))


def attach_measures(labelled: DataFrame, points: DataFrame,
                    amenities=KEPT_AMENITIES, popularity: DataFrame | None = None) -> DataFrame:
    """Add rarity and popularity to labelled rows; columns in analysis order.

    ``popularity`` (city, popularity) may be given when it is cheaper to
    count than re-deriving ``labelled``.
    """
    rarity = amenity_rarity(points, amenities)
    popularity = materialize(city_popularity(labelled) if popularity is None else popularity)
    if popularity.count() <= MOST_BROADCAST_CITIES:
        popularity = F.broadcast(popularity)
    return (labelled
            .join(popularity, "city", "inner")
            .join(F.broadcast(rarity), "amenity", "inner")
            .select(*ENRICHED_COLUMNS))


def point_counts(kept: DataFrame) -> DataFrame:
    """(lat, lon, n): kept rows per place, counted map-side before the shuffle."""
    return kept.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))


def popularity_from_places(places_with_city: DataFrame) -> DataFrame:
    """(city, popularity) from per-place counts that carry their city."""
    return (places_with_city.where(F.col("city") != UNKNOWN)
            .groupBy("city").agg(F.sum("n").alias("popularity")))


def enrich(points: DataFrame, responses: DataFrame, amenities=KEPT_AMENITIES) -> DataFrame:
    """The analysis table from stored replies: one row per kept point row
    whose service city is known (repeats stay, never multiplied).

    The rows are labelled once and stored, as both the table and its city
    counts need them.
    """
    kept = kept_points(points, amenities).select("lat", "lon", "amenity")
    return attach_measures(materialize(label_points(kept, responses)), points, amenities)


def enrich_fanout(points: DataFrame, responses: DataFrame,
                  amenities=KEPT_AMENITIES) -> DataFrame:
    """The analysis table as two plain coordinate joins produce it.

    Kept rows sharing (lat, lon, amenity) form a group of k rows; joining the
    geocoded rows back on the coordinates gives k*k rows and joining the
    points to those again k*k*k, which tables built that way contain. The
    groups are counted first and the k**3 copies are generated by ``explode``
    from the counts (spread over tasks), so no self-join is run.
    """
    kept = kept_points(points, amenities).select("lat", "lon", "amenity")
    groups = (label_points(kept, responses)
              .groupBy("lat", "lon", "amenity", "city")
              .agg(F.count(F.lit(1)).alias("k")))
    copies = F.col("k") * F.col("k") * F.col("k")
    popularity = groups.groupBy("city").agg(F.sum(copies).alias("popularity"))
    rarity = amenity_rarity(points, amenities)
    measured = (groups
                .join(popularity, "city", "inner")
                .join(F.broadcast(rarity), "amenity", "inner"))
    return repeat_rows(measured.select(*ENRICHED_COLUMNS, "k"), copies).select(*ENRICHED_COLUMNS)
