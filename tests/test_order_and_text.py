"""Jobs that depend on table order or exact number text."""

from __future__ import annotations

import duckdb
import pytest

from geoharbor.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir

# Edits per UTC day and amenity in table (file row) order: a row is late when
# it is more than 30 days before the greatest earlier timestamp.
DAILY_EDITS_SQL = """
WITH t AS (
  SELECT timestamp AS ts, amenity, file_row_number AS r
  FROM read_parquet('{path}', file_row_number = true)
), m AS (
  SELECT *, max(ts) OVER (ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM t
)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, amenity, count(*) AS edits
FROM m
WHERE ts IS NOT NULL AND (prev IS NULL OR ts >= prev - INTERVAL 30 DAY)
GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_edits_match_a_sequential_scan(spark, which):
    folder = data_dir(which)
    got = jobs.stream_daily_amenity_edits(spark, folder).collect()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = con.execute(DAILY_EDITS_SQL.format(path=f"{folder}/amenity_points.parquet")).fetchall()
    assert_same_rows(got, want)


def test_work_list_urls_use_shortest_round_trip_text(spark, sf001):
    rows = jobs.geocode_work_list(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.url == (f"https://geocoder.invalid/v1/geocode/reverse?lat={r.lat!r}"
                         f"&lon={r.lon!r}&format=json")


def test_jobs_run_on_odd_tables(spark, odd):
    for name in ("locate_photos", "reverse_geocode_points", "geocode_agreement_report",
                 "validate_city_boundaries", "stream_daily_amenity_edits", "heat_tile_pyramid",
                 "amenity_spelling_audit", "duplicate_location_report"):
        assert getattr(jobs, name)(spark, odd).count() >= 0
