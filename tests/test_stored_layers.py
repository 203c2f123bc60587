"""The stored marker layer can be read by tile."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from geoharbor.operators import layers


def test_a_tile_lies_in_few_row_groups(spark, scratch_dir):
    pick = random.Random(6)
    places = [(pick.uniform(49.0, 49.5), pick.uniform(-123.5, -122.0), "bank", "c") for _ in range(60_000)]
    markers = layers.marker_layer(spark.createDataFrame(places, "lat double, lon double, amenity string, city string"), zoom=13)
    layers.write_marker_layer(markers, f"{scratch_dir}/markers", row_group_bytes=32 * 1024)
    stored = spark.read.parquet(f"{scratch_dir}/markers")
    assert stored.exceptAll(markers).isEmpty() and stored.count() == len(places)

    groups = []
    for path in glob.glob(f"{scratch_dir}/markers/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        at = {meta.schema.column(i).name: i for i in range(meta.num_columns)}
        for g in range(meta.num_row_groups):
            x, y = (meta.row_group(g).column(at[n]).statistics for n in ("tile_x", "tile_y"))
            groups.append((x.min, x.max, y.min, y.max))
    tiles = stored.select("tile_x", "tile_y").distinct().collect()
    read = sum(a <= x <= b and c <= y <= d for x, y in tiles for a, b, c, d in groups)
    assert len(groups) >= 16 and read / len(tiles) <= len(groups) / 5, (len(groups), read / len(tiles))


def test_neighbouring_tiles_come_one_after_another(spark):
    tiles = spark.range(64).select((F.col("id") % 8).alias("x"), (F.col("id") / 8).cast("long").alias("y"))
    order = [(r.x, r.y) for r in tiles.orderBy(layers.tile_order(F.col("x"), F.col("y"))).collect()]
    assert order[:4] == [(0, 0), (1, 0), (0, 1), (1, 1)]
    assert all({(x // 4, y // 4) for x, y in order[i:i + 16]} == {(order[i][0] // 4, order[i][1] // 4)} for i in range(0, 64, 16))
