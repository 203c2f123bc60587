"""Nearest-neighbour jobs on the sf0.01 tables equal a brute-force search."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from geoharbor.operators import geocode
from geoharbor.plans import jobs
from geoharbor.sources import tables


def _brute(qlat, qlon, clat, clon):
    dlat = clat - qlat
    dlon = clon - qlon
    return np.sqrt(dlat * dlat + dlon * dlon)


def test_photo_nearest_pois_equals_brute_force(spark, sf001):
    got = {}
    for r in jobs.photo_nearest_pois(spark, sf001).collect():
        got.setdefault(r.path, []).append((r.rank, r.lat, r.lon, r.amenity, r.distance))
    cands = (geocode.kept_points(tables.amenity_points(spark, sf001))
             .select("lat", "lon", "amenity").distinct().collect())
    clat = np.array([c.lat for c in cands])
    clon = np.array([c.lon for c in cands])
    photos = jobs.located_photos(spark, sf001).collect()
    assert len(got) == len(photos)
    for p in photos:
        d = _brute(p.lat, p.lon, clat, clon)
        order = sorted(range(len(cands)), key=lambda i: (d[i], clat[i], clon[i], cands[i].amenity))[:3]
        want = [(k + 1, clat[i], clon[i], cands[i].amenity, d[i]) for k, i in enumerate(order)]
        assert sorted(got[p.path]) == want, p.path


def test_knn_vote_equals_brute_force(spark, sf001):
    rows = jobs.labelled_rows(spark, sf001).persist()
    train = rows.where(~F.col("is_valid")).select("lat", "lon", "city").collect()
    tlat = np.array([t.lat for t in train])
    tlon = np.array([t.lon for t in train])
    got = {(r.lat, r.lon): r.predicted_city for r in jobs.predict_knn(spark, sf001).collect()}
    points = rows.where("is_valid").select("lat", "lon").distinct().collect()
    assert len(got) == len(points)
    for q in points:
        d = _brute(q.lat, q.lon, tlat, tlon)
        order = sorted(range(len(train)), key=lambda i: (d[i], tlat[i], tlon[i], train[i].city))[:5]
        votes = Counter(train[i].city for i in order)
        best = max(votes.values())
        assert got[(q.lat, q.lon)] == min(c for c, v in votes.items() if v == best)
