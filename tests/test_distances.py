"""Distance searches and local centres against plain computations on made-up places."""

from __future__ import annotations

import numpy as np
import pytest

from geoharbor.operators import clusters, groups


def km(a, b):
    """Great-circle distances between two arrays of (lat, lon) rows."""
    a, b = np.radians(a)[:, None], np.radians(b)[None]
    h = np.sin((b - a)[..., 0] / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((b - a)[..., 1] / 2) ** 2
    return 12742 * np.arcsin(np.sqrt(np.minimum(h, 1)))


def around(rng, lat, lon, spread, n):
    places = np.array([lat, lon]) + rng.normal(0, spread, (n, 2))
    places[:, 1] = (places[:, 1] + 180) % 360 - 180
    return places


@pytest.fixture()
def places():
    rng = np.random.default_rng(2)
    return np.vstack([around(rng, 10, 180, 0.5, 60), around(rng, 89.6, 20, 0.3, 40).clip(-90, 180), around(rng, 49, -123, 0.1, 80), [[0, 0], [-90, 5]]])


@pytest.mark.parametrize("few", [clusters.FEW, 4])
def test_centres_of_chains_and_crowds(spark, places, monkeypatch, few):
    monkeypatch.setattr(clusters, "FEW", few)    # 4 makes crowded cubes split
    rng = np.random.default_rng(5)
    chain = np.column_stack([np.full(300, 20.0), 179.7 + 0.002 * np.arange(300)])    # steps of 209 m over the date line
    chain[:, 1] = (chain[:, 1] + 180) % 360 - 180
    all_places = np.vstack([places, chain, around(rng, 49.2, -123, 0.002, 150), around(rng, 49.21, -123, 0.002, 150)])
    rows = [(*map(float, p), ["bank", "pub", "atm"][i % 3]) for i, p in enumerate(all_places)]
    found = clusters.local_centres(spark.createDataFrame(rows + rows[:50], "lat double, lon double, amenity string")).collect()

    linked, group = km(all_places, all_places) <= 0.25, np.arange(len(all_places))
    while True:
        least = np.where(linked, group, len(group)).min(1)
        if (least == group).all():
            break
        group = least
    want = {}
    for g in np.unique(group):
        members = np.flatnonzero(group == g)
        if len(members) >= 5:
            want[min(map(tuple, all_places[members]))] = (len(members), len({i % 3 for i in members}), *all_places[members].mean(0))
    assert max(v[0] for v in want.values()) >= 300
    got = {(r.first_lat, r.first_lon): (r.points, r.amenities, r.mean_lat, r.mean_lon) for r in found}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_groups_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1200)] + [(5000, 5001), (5001, 5000), (7, 7)]
    found = {r.node: r.group for r in groups.connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(found) == 201 + 200 + 2
    assert len({found[i] for i in range(201)}) == len({found[i] for i in range(1000, 1200)}) == 1
    assert len(set(found.values())) == 3
    assert groups.connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0
