"""Point-to-city labelling from stored geocoder replies.

The hosted reverse geocoder was asked once per point; its replies are stored
in ``geocode_responses``. Each point takes the city of its latest successful
reply (greatest ``requested_at``, then ``request_id``). The lookup is reduced
to one row per point with a partial (map-side) ``max`` over a struct, so only
a small struct per point crosses the shuffle and a point asked many times
cannot skew a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoharbor.functions.constants import DEFAULT_GEOCODER_URL, KEPT_AMENITIES, UNKNOWN
from geoharbor.functions.replies import is_success, parsed_body, reply_city, reply_outcome


def kept_points(points: DataFrame, amenities=KEPT_AMENITIES) -> DataFrame:
    """Rows of the kept amenities (exact match) with both coordinates present.

    ``isin`` is pushed to the parquet scan as an ``In`` filter.
    """
    return points.where(
        F.col("amenity").isin(list(amenities))
        & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )


def filter_amenity(points: DataFrame, amenity: str) -> DataFrame:
    """Rows whose amenity equals ``amenity`` exactly (case and spaces matter)."""
    return points.where(F.col("amenity") == F.lit(amenity))


def parse_replies(responses: DataFrame) -> DataFrame:
    """Every stored reply with its city, logged repeats included."""
    return responses.select(
        "request_id", "lat", "lon", "requested_at", "http_status",
        reply_city(F.col("http_status"), F.col("body")).alias("city"),
    )


def reply_outcomes(responses: DataFrame) -> DataFrame:
    """Every stored reply with its outcome (see ``reply_outcome``)."""
    return responses.select(
        "request_id", "lat", "lon", "requested_at", "http_status",
        reply_outcome(F.col("body")).alias("outcome"),
    )


def _winning_reply(responses: DataFrame) -> Column:
    """Struct ordered by (requested_at, request_id) holding the reply's city,
    null for replies that cannot win."""
    ok = is_success(F.col("http_status"), F.col("body"))
    return F.when(ok, F.struct(
        F.col("requested_at"), F.col("request_id"),
        reply_city(F.col("http_status"), F.col("body")).alias("city"),
    ))


def winning_replies(responses: DataFrame) -> DataFrame:
    """(lat, lon, w): every reply with its ordered struct (null for replies
    that cannot set a city)."""
    return responses.select("lat", "lon", _winning_reply(responses).alias("w"))


def latest_city_per_point(responses: DataFrame) -> DataFrame:
    """One row per distinct point of the replies: its newest successful reply.

    A point with no successful reply gets ``'unknown'`` and null request
    fields; failed replies never replace a successful one.
    """
    best = (responses
            .select("lat", "lon", _winning_reply(responses).alias("w"))
            .groupBy("lat", "lon")
            .agg(F.max("w").alias("w")))
    return best.select(
        "lat", "lon",
        F.coalesce(F.col("w.city"), F.lit(UNKNOWN)).alias("city"),
        F.col("w.request_id").alias("request_id"),
        F.col("w.requested_at").alias("requested_at"),
    )


def service_cities(responses: DataFrame) -> DataFrame:
    """(lat, lon, city) for points whose latest successful reply names a city."""
    ok = responses.where(is_success(F.col("http_status"), F.col("body")))
    best = (ok.select("lat", "lon", _winning_reply(ok).alias("w"))
            .groupBy("lat", "lon")
            .agg(F.max("w").alias("w")))
    return (best.select("lat", "lon", F.col("w.city").alias("city"))
            .where(F.col("city") != UNKNOWN))


def label_points(points: DataFrame, responses: DataFrame) -> DataFrame:
    """Point rows with their service city; points without one are dropped.

    One output row per input row: the lookup holds one row per point, so the
    equi-join on the bit-equal coordinates never multiplies rows. A hot
    coordinate is split by adaptive skew-join handling.
    """
    return points.join(service_cities(responses), ["lat", "lon"], "inner")


def with_service_city(points: DataFrame, responses: DataFrame) -> DataFrame:
    """Point rows with their service city, ``'unknown'`` when there is none."""
    return (points.join(service_cities(responses), ["lat", "lon"], "left")
            .withColumn("city", F.coalesce(F.col("city"), F.lit(UNKNOWN))))


def geocode_allowlist(points: DataFrame, responses: DataFrame,
                      amenities=KEPT_AMENITIES) -> DataFrame:
    """Kept-amenity point rows labelled with a known city, repeats kept."""
    kept = kept_points(points, amenities).select("lat", "lon", "amenity")
    return label_points(kept, responses).select("lat", "lon", "amenity", "city")


def geocode_one_amenity(points: DataFrame, responses: DataFrame, amenity: str) -> DataFrame:
    """One amenity's labelled points, joined back on coordinates as a
    single-amenity geocoding run does: k rows at one place give k*k rows.

    Rows are counted per place first and the k*k copies are generated from
    the counts (spread over tasks), so no self-join is run.
    """
    from geoharbor.operators.repeat import repeat_rows
    rows = (filter_amenity(points, amenity)
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("lat", "lon", "amenity"))
    groups = (label_points(rows, responses)
              .groupBy("lat", "lon", "amenity", "city").agg(F.count(F.lit(1)).alias("k")))
    return repeat_rows(groups, F.col("k") * F.col("k")).select("lat", "lon", "amenity", "city")


def count_amenity(points: DataFrame, amenity: str) -> DataFrame:
    """Exactly one row (amenity, count); an amenity with no rows counts 0."""
    return (filter_amenity(points, amenity)
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(amenity).alias("amenity"), "count"))


def _shortest_double_text(c: Column) -> Column:
    """Decimal text of a double that reads back as the same value.

    Spark's double-to-string cast prints the shortest round-tripping digits,
    switching to exponent notation outside [1e-3, 1e7); map coordinates stay
    inside that range except for zero, which prints as ``0.0``.
    """
    return c.cast("string")


def geocode_requests(points: DataFrame, base_url: str = DEFAULT_GEOCODER_URL) -> DataFrame:
    """(lat, lon, url): one lookup request per distinct point."""
    distinct = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .select("lat", "lon").distinct()
    return distinct.select("lat", "lon", F.concat(
        F.lit(base_url + "?lat="), _shortest_double_text(F.col("lat")),
        F.lit("&lon="), _shortest_double_text(F.col("lon")),
        F.lit("&format=json")).alias("url"))


def geocode_work_list(points: DataFrame, responses: DataFrame,
                      base_url: str = DEFAULT_GEOCODER_URL,
                      amenities=KEPT_AMENITIES) -> DataFrame:
    """Distinct kept-amenity points still lacking a usable stored reply.

    A point is done once a 200 reply with a body that parses as JSON exists;
    the anti-join leaves the rest, each with the request URL to send.
    """
    todo = kept_points(points, amenities).select("lat", "lon").distinct()
    done = (responses
            .where((F.col("http_status") == 200) & parsed_body(F.col("body")).isNotNull())
            .select("lat", "lon").distinct())
    return geocode_requests(todo.join(done, ["lat", "lon"], "left_anti"), base_url)


def response_error_summary(responses: DataFrame) -> DataFrame:
    """Replies per (http_status, outcome): row count and distinct points."""
    return (reply_outcomes(responses)
            .groupBy("http_status", "outcome")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("lat", "lon").alias("points")))
