"""Changes between extracts, photo trips, and reports with their written files.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from geoharbor.operators import changes
from geoharbor.plans import jobs
from geoharbor.schemas import POINTS


def test_changes_compare_whole_rows_as_multisets(spark):
    t = dt.datetime(2020, 1, 1)
    same = (1.0, 2.0, t, "pub", None, {"a": "1", "b": "2"})
    turned = (1.0, 2.0, t, "pub", None, {"b": "2", "a": "1"})
    twice = (None, 3.0, None, None, "x", None)
    old = [same, twice, (5.0, 5.0, t, "atm", "old", {}), (6.0, 6.0, t, "bank", None, {})]
    new = [turned, twice, twice, (5.0, 5.0, t, "atm", None, {}), (7.0, 7.0, t, "bank", None, {})]
    got = changes.extract_changes(spark.createDataFrame(old, POINTS), spark.createDataFrame(new, POINTS))
    assert {tuple(r) for r in got.collect()} == {
        (None, 3.0, None, "changed", 1, 2), (5.0, 5.0, "atm", "changed", 1, 1),
        (6.0, 6.0, "bank", "removed", 1, 0), (7.0, 7.0, "bank", "added", 0, 1)}


def test_reports_are_ordered_and_equal_their_file(spark, tiny):
    for job, name in ((jobs.amenity_report, "amenity_count"), (jobs.city_report, "all_cities")):
        rows = [tuple(r) for r in job(spark, tiny).collect()]
        assert len(rows) > 5
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0]))
        written = spark.read.schema("name string, n long").csv(
            jobs.output_dir(spark, tiny, name), nullValue="\0", emptyValue="", escape='"')
        assert [tuple(r) for r in written.collect()] == rows


def test_analysis_rows_are_not_shuffled_by_city(spark, sf001):
    plan = jobs.analysis_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(city" not in plan
    plan = jobs.sample_marker_layer(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
