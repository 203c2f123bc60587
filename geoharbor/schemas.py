"""Fixed schemas of every table and file the jobs read or write."""

from pyspark.sql import types as T

# Raw point extract: one row per mapped amenity, known by its values only.
POINTS = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("amenity", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
])

# Geocoded rows as written per amenity: headerless CSV, bound by position.
GEOCODED = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("amenity", T.StringType()),
    T.StructField("city", T.StringType()),
])

# The analysis table as written: headerless CSV; the third column is city.
ENRICHED = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("rarity", T.LongType()),
    T.StructField("amenity", T.StringType()),
    T.StructField("popularity", T.LongType()),
])

GEOCODE_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CITY_BOUNDARIES = T.StructType([
    T.StructField("boundary_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("min_lat", T.DoubleType()),
    T.StructField("max_lat", T.DoubleType()),
    T.StructField("min_lon", T.DoubleType()),
    T.StructField("max_lon", T.DoubleType()),
    T.StructField("ring_lat", T.ArrayType(T.DoubleType())),
    T.StructField("ring_lon", T.ArrayType(T.DoubleType())),
])

# A folder of photo files as Spark's binaryFile source lists it.
PHOTOS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
