"""Reading cities out of stored reply bodies."""

from __future__ import annotations

from pyspark.sql import functions as F

from geoharbor.functions.replies import reply_city
from geoharbor.operators import geocode


def test_reply_outcomes_and_cities(spark):
    # Made-up reply bodies covering each failure kind.
    bodies = [
        (200, '{"results": [{"city": "Vancouver "}, {"city": "Surrey"}]}', "city", "Vancouver "),
        (200, '{\n  "results": [\n    {"city": "P\\u00c9"}\n  ]\n}', "city", "PÉ"),
        (200, '{"results": [{"city": "Cut', "not_json", "unknown"),
        (200, '{"results": [{"city": "A"}]} trailing', "not_json", "unknown"),
        (200, '{"results": []}', "no_results", "unknown"),
        (200, '{"results": {"city": "A"}}', "no_results", "unknown"),
        (200, '{"other": 1}', "no_results", "unknown"),
        (200, '{"results": [{"town": "T"}]}', "no_city", "unknown"),
        (200, '{"results": [{"city": null}]}', "no_city", "unknown"),
        (200, '{"results": [{"city": 7}]}', "no_city", "unknown"),
        (429, '{"results": [{"city": "A"}]}', "city", "unknown"),
        (502, "<html><body>502 Bad Gateway</body></html>", "not_json", "unknown"),
        (0, None, "no_body", "unknown"),
    ]
    rows = [(i, 49.0, -123.0, None, status, body) for i, (status, body, _, _) in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id bigint, lat double, lon double, "
                                     "requested_at timestamp, http_status int, body string")
    outcomes = {r.request_id: r.outcome for r in geocode.reply_outcomes(df).collect()}
    cities = {r.request_id: r.city for r in geocode.parse_replies(df).collect()}
    for i, (_, _, outcome, city) in enumerate(bodies):
        assert (outcomes[i], cities[i]) == (outcome, city), bodies[i]


def test_text_after_the_value_is_not_json(spark):
    bodies = ['{"results":[{"city":"X"}]} {"a":1}', '{"results":[{"city":"X"}]}}', "404 page not found",
              "502 Bad Gateway", "", '{"results":[{"city":"X"}]}']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = [r[0] for r in rows.select(reply_city(F.lit(200), F.col("body"))).collect()]
    assert found == ["unknown"] * 5 + ["X"]


def test_repeated_keys_are_json(spark):
    # Made-up bodies: a key occurs twice at the top, in a later place, in the first place.
    found = {'{"results":[{"city":"X"}],"a":1,"a":2}': "X", '{"results":[{"city":"X"},{"b":1,"b":2}]}': "X",
             '{"results":[{"city":"X","b":1,"b":2}]}': "X", '{"results":[{"city":5}],"a":1,"a":2}': "unknown",
             '{"results":[{"city":"X"}],"a":1,"a":2': "unknown", '{"results":[{"city":"X"}],"a":1,"a":2} x': "unknown"}
    rows = spark.createDataFrame([(b,) for b in found], "body string")
    assert {r.body: r.city for r in rows.select("body", reply_city(F.lit(200), F.col("body")).alias("city")).collect()} == found
