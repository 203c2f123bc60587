"""geoharbor: point-of-interest analytics on Spark.

Assigns amenity points to cities (from stored reverse-geocoder replies or from
city boundary polygons), enriches them with amenity and city frequencies,
locates geotagged photos, predicts a photo's city with a five-model vote and
computes the tables behind scatter plots, marker maps and heat maps.

Every job is a plain function from DataFrames to DataFrames; the jobs in
:mod:`geoharbor.plans.jobs` read the input tables from a folder and are the
entry points a scheduler calls.
"""

__all__ = ["session", "schemas"]
