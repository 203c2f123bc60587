"""Web-map tile and cell indices at the edges of the world."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from geoharbor.functions.webmap import cell_xy, tile_xy


def _expected(lat, lon, zoom, size):
    s = 256 * 2 ** zoom
    lat = max(-85.0511, min(85.0511, lat))
    x = s * (lon + 180) / 360
    y = s * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2
    last = math.ceil(s / size) - 1
    return (min(max(math.floor(x / size), 0), last), min(max(math.floor(y / size), 0), last))


def test_tiles_and_cells_clamp_to_the_world(spark):
    # Made-up points: ordinary, swapped coordinates, the poles, the antimeridian.
    pts = [(49.25, -123.1), (-123.1, 49.25), (90.0, 0.0), (-90.0, 179.9999), (0.0, 180.0),
           (0.0, -180.0), (85.0511, -180.0), (49.0, -122.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    for zoom, size in ((11, 256), (11, 16), (8, 16), (14, 16)):
        fn = tile_xy if size == 256 else (lambda a, b, z: cell_xy(a, b, z, size))
        x, y = fn(F.col("lat"), F.col("lon"), zoom)
        got = [(r.x, r.y) for r in df.select(x.alias("x"), y.alias("y")).collect()]
        assert got == [_expected(a, b, zoom, size) for a, b in pts], (zoom, size)
