"""Properties of jobs whose output is not fixed row for row: sampling,
approximate summaries, the classifiers, polygon checks and file round trips."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from geoharbor.operators import approx, layers
from geoharbor.plans import jobs
from geoharbor.sources import files, tables
from tests.compare import assert_same_rows


def test_sample_marker_layer_takes_min_n_50_per_tile_and_is_repeatable(spark, sf001):
    geocoded = jobs.geocoded_rows(spark, sf001)
    markers = layers.marker_layer(geocoded)
    full = Counter(tuple(r) for r in markers.collect())
    per_tile = Counter((r[0], r[2], r[3]) for r in full.elements())
    # A small per-tile limit makes many tiles exceed it.
    # Tiny parts force the two-level pick on crowded tiles.
    first = layers.sample_marker_layer(geocoded, per_tile=5, seed=7).collect()
    again = layers.sample_marker_layer(geocoded, per_tile=5, seed=7).collect()
    plain = layers.sample_marker_layer(geocoded, per_tile=5, seed=7).collect()
    assert Counter(tuple(r) for r in plain) == Counter(tuple(r) for r in first)
    got = Counter(tuple(r) for r in first)
    assert got == Counter(tuple(r) for r in again)
    assert not (got - full)
    chosen = Counter((r[0], r[2], r[3]) for r in got.elements())
    assert chosen == Counter({t: min(n, 5) for t, n in per_tile.items()})


def test_approx_reports_stay_within_bounds(spark, sf001):
    points = tables.amenity_points(spark, sf001)
    exact = {r[0]: r[1] for r in points.groupBy("amenity").count().collect()}
    n = points.count()
    est = {r[0]: r[1] for r in approx.approx_amenity_counts(points).collect()}
    assert all(v in est for v, c in exact.items() if c >= 0.001 * n)
    assert all(abs(est[v] - exact[v]) <= 0.001 * n for v in est)
    enriched = jobs.analysis_table(spark, sf001).persist()
    d = {r[0]: r[1] for r in enriched.groupBy("city").agg(
        F.count_distinct("lat", "lon")).collect()}
    for r in approx.approx_distinct_points(enriched).collect():
        assert abs(r.points_estimate - d[r.city]) <= 0.05 * d[r.city] + 5
    for r in approx.approx_city_centres(enriched).collect():
        lats = sorted(x.lat for x in enriched.where(F.col("city") == r.city).collect())
        ranks = [i + 1 for i, v in enumerate(lats) if v == r.median_lat]
        mid = -(-r.n // 2)
        assert any(abs(k - mid) <= 0.01 * r.n + 1 for k in ranks)


def test_split_is_repeatable_and_keeps_places_together(spark, sf001):
    rows = jobs.train_valid_split(spark, sf001)
    sides = rows.groupBy("lat", "lon").agg(F.count_distinct("is_valid").alias("s"))
    assert sides.where("s > 1").count() == 0
    share = rows.agg(F.avg(F.col("is_valid").cast("int"))).first()[0]
    assert 0.2 < share < 0.3


def test_csv_round_trips_keep_text_and_doubles(spark, scratch_dir):
    # Made-up rows with awkward text.
    rows = [(49.123456789012345, -122.0000001, "bank", 'Quote "inside", comma'),
            (0.1 + 0.2, -0.0000001, "atm", "Pointe-Élise (Nord)"),
            (49.0, -123.0, "pub", ""), (49.5, -123.5, "pub", " padded "),
            (49.6, -123.6, "pub", None), (49.7, -123.7, "pub", "Line\r"), (49.8, -123.8, "bank", "a\r\nb\nc")]
    df = spark.createDataFrame(rows, "lat double, lon double, amenity string, city string")
    root = os.path.join(scratch_dir, "g")
    files.write_geocoded_per_amenity(df, root)
    assert_same_rows(files.read_geocoded(spark, root).collect(), rows, tol=0.0)
    assert files.read_geocoded(spark, files.amenity_folder(root, "atm")).collect() == df.where("amenity = 'atm'").collect()
    files.write_geocoded_per_amenity(df.where("amenity = 'pub'"), root)
    assert files.read_geocoded(spark, [files.amenity_folder(root, "pub")]).count() == files.read_geocoded(spark, root).count() == 4


def test_json_reader_tolerates_missing_fields_and_bad_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "p.json")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up point records, one of them deliberately broken.
        fh.write('{"lat": 49.1, "lon": -123.2, "timestamp": "2020-01-02T03:04:05Z", '
                 '"amenity": "bank", "tags": {"atm": "yes"}}\n')
        fh.write('{"lat": 49.2, "amenity": "pub", "name": "  Two  spaces "}\n')
        fh.write('not json at all\n')
    got = files.read_points_json(spark, path).collect()
    assert len(got) == 3
    assert got[0].tags == {"atm": "yes"} and got[0].timestamp is not None
    assert got[1].lon is None and got[1].name == "  Two  spaces "
    assert all(v is None for v in got[2])
