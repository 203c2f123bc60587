"""Physical plans: built-in expressions only (no Python outside the photo
tag reader), no Cartesian products, filters reach the scan, and results that
do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from geoharbor.plans import jobs
from tests.compare import assert_same_rows

PLAN_JOBS = ["analysis_table", "geocoded_rows", "boundary_geocoded_rows", "heat_tile_pyramid",
             "sample_marker_layer", "dedupe_poi_records", "response_error_summary",
             "geocode_work_list", "city_amenity_matrix", "validate_city_boundaries",
             "reverse_geocode_points", "geocode_agreement_report"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_python_and_no_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_kept_amenity_filter_reaches_the_scan(spark, sf001):
    assert "PushedFilters: [In(amenity" in _plan(jobs.analysis_table(spark, sf001))
    plan = _plan(jobs.geocoded_rows(spark, sf001))    # what the analysis table stores before it counts
    assert "PushedFilters: [In(amenity" in plan
    assert "ReadSchema: struct<lat:double,lon:double,amenity:string>" in plan


def test_photo_reader_is_the_only_python_stage(spark, sf001):
    plan = _plan(jobs.locate_photos(spark, sf001))
    assert "MapInPandas" in plan or "PythonMapInArrow" in plan or "MapInArrow" in plan


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = jobs.analysis_table(spark, sf001).collect()
        few_heat = jobs.heat_tile_pyramid(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = jobs.analysis_table(spark, sf001).collect()
        many_heat = jobs.heat_tile_pyramid(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)
    assert_same_rows(few_heat, many_heat)
