"""Repair of raw points on made-up rows, one for each rule."""

from __future__ import annotations

from geoharbor.operators import repair
from geoharbor.schemas import POINTS

AREA = [("c", [49.0, 49.0, 49.5, 49.5, 49.0], [-123.0, -122.0, -122.0, -123.0, -123.0])]


def test_each_rule_and_a_second_repair(spark):
    area = spark.createDataFrame(AREA, "city string, ring_lat array<double>, ring_lon array<double>")
    raw = [(49.1, -122.5, None, "bank", "A", {"a": "1", "b": "2"}), (-122.5, 49.1, None, " BANK　", "A", {"b": "2", "a": "1"}),
           (49.5, -122.0, None, "ATM; fast   food;;atm", None, {}), (49.1, -122.5, None, " ; ", "B", None), (49.1, -122.5, None, None, "C", None),
           (0.0, 0.0, None, "pub", "D", None), (None, -122.5, None, "pub", "E", None)]
    good, bad = repair.repair_points(spark.createDataFrame(raw, POINTS), area)
    found = sorted((r.lat, r.lon, r.amenity, r.name, r.tags, r.source_rows) for r in good.collect())
    assert found == [(49.1, -122.5, "bank", "A", {"a": "1", "b": "2"}, 2), (49.5, -122.0, "atm", None, {}, 1), (49.5, -122.0, "fast_food", None, {}, 1)]
    assert {(r.name, r.reason) for r in bad.collect()} == {("B", "no_amenity"), ("C", "no_amenity"), ("D", "outside_area"), ("E", "no_coordinates")}
    again, none = repair.repair_points(good.drop("source_rows"), area)
    assert sorted(map(str, again.drop("source_rows").collect())) == sorted(map(str, good.drop("source_rows").collect())) and none.isEmpty()
