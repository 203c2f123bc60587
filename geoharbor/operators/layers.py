"""Tables behind the scatter plots, the marker map and the heat maps.

Pictures are drawn by a viewer; these jobs compute their data as
long-form tables keyed by series, tile or cell, each in one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoharbor.functions.constants import KEPT_AMENITIES, PLOT_CITY_SERIES, POPULARITY_THRESHOLD
from geoharbor.functions.webmap import cell_xy, tile_xy


def city_series(enriched: DataFrame, threshold: int = POPULARITY_THRESHOLD,
                spellings=PLOT_CITY_SERIES) -> DataFrame:
    """Rows of the per-city plot: popularity above ``threshold`` (per raw
    spelling, before merging), listed spellings only, mapped to their series
    with a 0-based colour index in plot order."""
    series_order: list[str] = []
    for _, series in spellings:
        if series not in series_order:
            series_order.append(series)
    to_series = F.create_map(*[F.lit(x) for pair in spellings for x in pair])
    series = F.try_element_at(to_series, F.col("city"))
    order = F.array(*[F.lit(s) for s in series_order])
    return (enriched
            .where((F.col("popularity") > threshold)
                   & F.col("city").isin([s for s, _ in spellings]))
            .select(series.alias("series"),
                    (F.array_position(order, series) - 1).cast("int").alias("series_index"),
                    "lat", "lon"))


def amenity_series(enriched: DataFrame, amenities=KEPT_AMENITIES) -> DataFrame:
    """Rows of the per-amenity plot: every analysis row, no popularity filter."""
    order = F.array(*[F.lit(a) for a in amenities])
    return (enriched.where(F.col("amenity").isin(list(amenities)))
            .select(F.col("amenity").alias("series"),
                    (F.array_position(order, F.col("amenity")) - 1).cast("int")
                    .alias("series_index"),
                    "lat", "lon"))


def marker_layer(geocoded: DataFrame, zoom: int = 11) -> DataFrame:
    """One marker per geocoded row with its web-map tile at ``zoom``."""
    tx, ty = tile_xy(F.col("lat"), F.col("lon"), zoom)
    return geocoded.select("amenity", F.lit(zoom).cast("int").alias("zoom"),
                           tx.alias("tile_x"), ty.alias("tile_y"), "lat", "lon")


def tile_order(tile_x: Column, tile_y: Column) -> Column:
    """A tile's place on a curve that visits neighbouring tiles one after another: the bits of
    both numbers in turn."""
    def spread(number: Column) -> Column:
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                            (2, 0x3333333333333333), (1, 0x5555555555555555)):
            number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
        return number
    return spread(tile_x).bitwiseOR(F.shiftleft(spread(tile_y), 1))


def write_marker_layer(markers: DataFrame, path: str, row_group_bytes: int = 4 * 1024 * 1024) -> None:
    """Store markers as Parquet in tile order, so that a reader of few tiles skips nearly all of
    it by the tile ranges kept for each row group.

    Ranges are cut by tile, then position, so a crowded tile spreads over several files.
    """
    order = [tile_order(F.col("tile_x"), F.col("tile_y")), F.col("lat"), F.col("lon")]
    (markers.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").option("parquet.block.size", row_group_bytes).parquet(path))


def heat_layer(geocoded: DataFrame, zoom: int = 11, cell_px: int = 16) -> DataFrame:
    """Rows per amenity and ``cell_px``-pixel cell at ``zoom``, each row weighing 1."""
    cx, cy = cell_xy(F.col("lat"), F.col("lon"), zoom, cell_px)
    return (geocoded.select("amenity", cx.alias("cell_x"), cy.alias("cell_y"))
            .groupBy("amenity", "cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("weight"))
            .select("amenity", F.lit(zoom).cast("int").alias("zoom"),
                    "cell_x", "cell_y", "weight"))


def heat_pyramid(geocoded: DataFrame, min_zoom: int = 8, max_zoom: int = 14,
                 cell_px: int = 16) -> DataFrame:
    """Row counts per ``cell_px`` cell at every zoom from ``min_zoom`` to ``max_zoom``.

    Rows are counted once at the finest zoom; each coarser zoom is a roll-up
    of those cells (a zoom step halves the world in pixels, and the pixel of
    a coarser zoom is the finer pixel divided by a power of two, exactly in
    floating point), so only distinct fine cells are expanded per zoom.
    """
    cx, cy = cell_xy(F.col("lat"), F.col("lon"), max_zoom, cell_px)
    fine = (geocoded.select(cx.alias("fx"), cy.alias("fy"))
            .groupBy("fx", "fy").agg(F.count(F.lit(1)).alias("w")))
    zooms = F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))).alias("zoom")
    return (fine.select("fx", "fy", "w", zooms)
            .select(F.col("zoom").cast("int").alias("zoom"),
                    F.expr(f"shiftright(fx, {max_zoom} - zoom)").alias("cell_x"),
                    F.expr(f"shiftright(fy, {max_zoom} - zoom)").alias("cell_y"), "w")
            .groupBy("zoom", "cell_x", "cell_y")
            .agg(F.sum("w").alias("weight")))


def sample_marker_layer(geocoded: DataFrame, per_tile: int = 50, zoom: int = 11,
                        seed: int = 42) -> DataFrame:
    """At most ``per_tile`` markers per amenity and tile, chosen at random.

    Each row gets a pseudo-random key from a seeded hash of its values, so a
    seed gives the same choice on any partitioning; the rows kept are those
    with the smallest keys in their (amenity, tile). Repeated rows share a
    key and are interchangeable, so the pick is a sub-multiset of the tile.

    Spark applies the rank limit in every task before the shuffle (for limits
    up to ``spark.sql.optimizer.windowGroupLimitThreshold``), so a crowded tile
    sends at most ``per_tile`` rows per task.
    """
    key = F.xxhash64(F.lit(seed), "amenity", "lat", "lon")
    rank = F.row_number().over(Window.partitionBy("amenity", "tile_x", "tile_y").orderBy("_key"))
    return (marker_layer(geocoded, zoom).withColumn("_key", key)
            .withColumn("_rank", rank).where(F.col("_rank") <= per_tile)
            .select("amenity", "zoom", "tile_x", "tile_y", "lat", "lon"))
