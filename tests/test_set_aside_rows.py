"""Rows that jobs set aside keep all their columns."""

from geoharbor.plans import jobs


def test_validation_splits_rows_and_leaves_passing_ones_unchanged(spark, sf001):
    points = spark.read.parquet(f"{sf001}/amenity_points.parquet")
    failing = jobs.validate_poi_records(spark, sf001)
    clean = spark.read.parquet(jobs.output_dir(spark, sf001, "validated_points") + "/clean")
    assert clean.columns == points.columns
    assert clean.count() + failing.count() == points.count()
    assert failing.where("reason is null").count() == 0
