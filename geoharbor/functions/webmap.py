"""Web Mercator pixel arithmetic as Spark column expressions.

At zoom ``z`` the world is ``s = 256 * 2**z`` pixels wide. A point's pixel is
``x = s * (lon + 180) / 360`` and ``y = s * (1 - asinh(tan(radians(lat))) / pi) / 2``
with latitude clamped to +-85.0511 and pixels clamped to ``[0, s)``. A tile is
256 pixels and a heat cell ``cell_px`` pixels.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LAT = 85.0511
TILE_PX = 256


def world_px(zoom: int) -> float:
    return float(TILE_PX * 2 ** zoom)


def pixel_x(lon: Column, zoom: int) -> Column:
    return F.lit(world_px(zoom)) * (lon + F.lit(180.0)) / F.lit(360.0)


def pixel_y(lat: Column, zoom: int) -> Column:
    clamped = F.least(F.greatest(lat, F.lit(-MAX_LAT)), F.lit(MAX_LAT))
    merc = F.asinh(F.tan(F.radians(clamped)))
    return F.lit(world_px(zoom)) * (F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0)


def cell_index(pixel: Column, zoom: int, cell_px: int) -> Column:
    """floor(pixel / cell_px) of the pixel clamped to [0, s).

    For any pixel in [0, s) the index is at most ceil(s / cell_px) - 1, so
    clamping the index is the same as clamping the pixel.
    """
    last = math.ceil(world_px(zoom) / cell_px) - 1
    idx = F.floor(F.greatest(pixel, F.lit(0.0)) / F.lit(float(cell_px)))
    return F.least(idx, F.lit(last)).cast("bigint")


def tile_xy(lat: Column, lon: Column, zoom: int) -> tuple[Column, Column]:
    return (cell_index(pixel_x(lon, zoom), zoom, TILE_PX),
            cell_index(pixel_y(lat, zoom), zoom, TILE_PX))


def cell_xy(lat: Column, lon: Column, zoom: int, cell_px: int) -> tuple[Column, Column]:
    return (cell_index(pixel_x(lon, zoom), zoom, cell_px),
            cell_index(pixel_y(lat, zoom), zoom, cell_px))
