"""Reading the city out of a stored reverse-geocoder reply.

A reply body is JSON with a ``results`` list of places; the first place's
``city`` is the answer. Bodies are parsed once into Spark's VARIANT type
(``try_parse_json`` yields null for cut-off text and HTML error pages), so the
path lookups below run inside the JVM without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoharbor.functions.constants import UNKNOWN


def _is_whole(parse, body: Column) -> Column:
    """True when ``parse`` accepts all of the body as one value.

    Parsers stop after the first complete value, so text after it would pass.
    Only one whole value can stand both alone in a list and as the member of an
    object, so the body must parse in both places.
    """
    listed = parse(F.concat(F.lit("["), body, F.lit("]")), "array<string>")
    member = parse(F.concat(F.lit('{"v":'), body, F.lit("}")), "v string")
    return listed.isNotNull() & member.isNotNull()


def parsed_body(body: Column) -> Column:
    """The body as VARIANT, or null when it is missing or not JSON.

    VARIANT allows no key twice in one object. A body with repeated keys is
    reduced to what is read from it: its results, its first place, or that
    place's city, whichever no repeated key is left in.
    """
    strict = F.when(_is_whole(lambda text, _: F.try_parse_json(text), body), F.try_parse_json(body))

    def loose(text: Column, schema: str) -> Column:
        value = F.from_json(text, schema)
        return value["v"] if schema.startswith("v ") else value

    def only(path: str, before: str, after: str) -> Column:
        return F.try_parse_json(F.concat(F.lit(before), F.get_json_object(body, path), F.lit(after)))

    city = F.to_json(F.struct(F.get_json_object(body, "$.results[0].city").alias("city")))
    reduced = F.coalesce(only("$.results", '{"results":', "}"), only("$.results[0]", '{"results":[', "]}"),
                         F.try_parse_json(F.concat(F.lit('{"results":['), city, F.lit("]}"))))
    return F.coalesce(strict, F.when(_is_whole(loose, body), F.when(F.get_json_object(body, "$.results").isNull(), F.try_parse_json(F.lit("{}"))).otherwise(reduced)))


def reply_outcome(body: Column) -> Column:
    """Why a reply does or does not name a city.

    ``no_body``, ``not_json``, ``no_results`` (missing, not a list or empty),
    ``no_city`` (first place without a string ``city``) or ``city``.
    """
    parsed = parsed_body(body)
    results = F.try_variant_get(parsed, "$.results", "array<variant>")
    first_city = F.variant_get(parsed, "$.results[0].city", "variant")
    return (
        F.when(body.isNull(), F.lit("no_body"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(F.coalesce(F.size(results), F.lit(-1)) <= 0, F.lit("no_results"))
        .when(F.coalesce(F.schema_of_variant(first_city), F.lit("")) != "STRING",
              F.lit("no_city"))
        .otherwise(F.lit("city"))
    )


def reply_city(status: Column, body: Column) -> Column:
    """The first place's ``city`` as written, or ``'unknown'``.

    Only a 200 reply whose whole body parses counts; escaped letters are
    decoded, case and spaces are kept, later places are ignored.
    """
    parsed = parsed_body(body)
    first_city = F.variant_get(parsed, "$.results[0].city", "variant")
    is_text = F.coalesce(F.schema_of_variant(first_city) == "STRING", F.lit(False))
    return (
        F.when((status == 200) & is_text, F.variant_get(first_city, "$", "string"))
        .otherwise(F.lit(UNKNOWN))
    )


def is_success(status: Column, body: Column) -> Column:
    """A reply that may set a point's city: HTTP 200 with a body."""
    return (status == 200) & body.isNotNull()
