"""Versioned tables, the lookup upsert and the incremental analysis table."""

from __future__ import annotations

import datetime as dt
import os

from geoharbor.operators import enrich
from geoharbor.sources import tables


def test_geocoded_csv_keeps_line_breaks(spark, scratch_dir):
    from geoharbor.sources import files

    rows = [(49.1, -123.0, "pub", "A\nB"), (49.2, -123.1, "bank", 'say "x"'), (49.3, -123.2, "atm", "")]
    df = spark.createDataFrame(rows, files.GEOCODED)
    files.write_geocoded(df, f"{scratch_dir}/geocoded")
    assert sorted(map(tuple, files.read_geocoded(spark, f"{scratch_dir}/geocoded").collect())) == rows
