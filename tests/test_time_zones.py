"""Results do not depend on the session time zone."""

from __future__ import annotations

from geoharbor.plans import jobs
from tests.compare import assert_same_rows

NAMES = ["locate_photos", "stream_daily_amenity_edits", "dedupe_poi_records"]


def test_results_ignore_the_session_time_zone(spark, tiny):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {n: getattr(jobs, n)(spark, tiny).collect() for n in NAMES}
        spark.conf.set("spark.sql.session.timeZone", "America/Vancouver")
        # Another spelling of the folder gives fresh output and stream checkpoint folders.
        local = {n: getattr(jobs, n)(spark, tiny + "/.").collect() for n in NAMES}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for n in NAMES:
        assert_same_rows(local[n], utc[n])
