"""What changed between two versions of the point extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW = ("lat", "lon", "amenity", "timestamp", "name", "_tags")


def extract_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Places (lat, lon, amenity) that were added, removed or changed.

    A place changed if its whole rows differ as multisets; null equals null
    and the order of tags does not matter. Both extracts are counted in one
    pass, equal rows first, so a place with very many rows stays cheap.
    """
    def counted(points: DataFrame, old_rows: int) -> DataFrame:
        tags = F.array_sort(F.map_entries("tags")).alias("_tags")
        return points.select("lat", "lon", "amenity", "timestamp", "name", tags,
                             F.lit(old_rows).alias("_old"), F.lit(1 - old_rows).alias("_new"))

    rows = (counted(old, 1).unionByName(counted(new, 0)).groupBy(*ROW)
            .agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new")))
    places = rows.groupBy("lat", "lon", "amenity").agg(
        F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"),
        F.max(F.col("_old") != F.col("_new")).alias("_differ"))
    status = (F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed")
              .otherwise("changed"))
    return places.where("_differ").select("lat", "lon", "amenity", status.alias("status"), "old_rows", "new_rows")
