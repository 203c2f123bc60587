"""Local centres: groups of places joined by short walks.

Two places are linked when they lie within a radius of each other. In a busy centre all pairs
would be far too many, so places are put into cubes small enough for everything in one cube to
be linked; groups then form between cubes. For two cubes near each other, the boxes around
their content often settle whether any pair is linked. Where they don't, few places are
compared one by one, and many are split into smaller cubes first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoharbor.functions.sphere import AXES, position, straight_km
from geoharbor.operators.groups import connected_groups
from geoharbor.operators.nearest import as_boxes, boxes, gap, hi, lo, reach
from geoharbor.session import materialize

CUBE = ("cx", "cy", "cz")
FEW = 10_000    # pairs of places that two cubes compare one by one


def place_cubes(places: DataFrame, side: float) -> DataFrame:
    """Places with the number of their cube along each axis."""
    return places.select("*", *(F.floor(F.col(lo(a)) / side).alias(c) for a, c in zip(AXES, CUBE)))


def marked(cubes: DataFrame, mark: str, *keys: str) -> DataFrame:
    return cubes.select(*(F.col(k).alias(mark + k) for k in ("cube", "n", *keys, *(side(a) for a in AXES for side in (lo, hi)))))


def near_cubes(cubes: DataFrame, radius: float) -> DataFrame:
    """Each pair of different cubes whose boxes are no farther apart than the radius."""
    steps = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    around = F.explode(F.array(*(F.struct(*(F.lit(s).alias(c) for s, c in zip(step, CUBE))) for step in steps))).alias("_step")
    one = marked(cubes, "a_", *CUBE).select("*", around)
    one = one.select("*", *((F.col("a_" + c) + F.col(f"_step.{c}")).alias("b_" + c) for c in CUBE)).drop("_step")
    return one.join(marked(cubes, "b_", *CUBE), ["b_" + c for c in CUBE]).where(gap(AXES, "a_", "b_") <= radius)


def linked_cubes(places: DataFrame, cubes: DataFrame, side: float, radius: float) -> DataFrame:
    """(a, b): pairs of cubes of which some places are within the radius.

    ``places`` has cube and box columns; ``cubes`` sums them up.
    """
    pairs = materialize(near_cubes(cubes, radius).withColumn("whole", reach(AXES, "a_", "b_") <= radius))
    pair = [F.col("a_cube").alias("a"), F.col("b_cube").alias("b")]
    links = pairs.where("whole").select(*pair)
    open_pairs = pairs.where("not whole").select(*pair, "a_n", "b_n", F.lit(0).alias("a_part"), F.lit(0).alias("b_part"))
    parts = places.withColumn("part", F.lit(0))
    while True:
        few = open_pairs.where(F.col("a_n") * F.col("b_n") <= FEW)
        one, two = (parts.select(F.col("cube").alias(m), F.col("part").alias(m + "_part"), *(F.col(s(x)).alias(f"{m}_{s(x)}") for x in AXES for s in (lo, hi))) for m in "ab")
        links = links.union(few.join(one, ["a", "a_part"]).join(two, ["b", "b_part"]).where(gap(AXES, "a_", "b_") <= radius).select("a", "b").distinct())
        many = open_pairs.where(F.col("a_n") * F.col("b_n") > FEW)
        if many.isEmpty():
            return links.distinct()
        # Split the crowded ones: the same places in cubes a quarter as wide.
        side /= 4
        parts = materialize(places.withColumn("part", F.xxhash64(*(F.floor(F.col(lo(a)) / side) for a in AXES))))
        sums = materialize(boxes(parts, AXES, "cube", "part").join(parts.groupBy("cube", "part").agg(F.count("*").alias("n")), ["cube", "part"]))
        smaller = many.select("a", "b").distinct()
        for m in "ab":
            smaller = smaller.join(marked(sums, m + "_", "part").withColumnRenamed(m + "_cube", m), m)
        smaller = materialize(smaller.where(gap(AXES, "a_", "b_") <= radius).withColumn("whole", reach(AXES, "a_", "b_") <= radius))
        settled = smaller.where("whole").select("a", "b").distinct()
        links = links.union(settled)
        open_pairs = materialize(smaller.join(settled, ["a", "b"], "left_anti").select("a", "b", "a_n", "b_n", "a_part", "b_part"))


def local_centres(amenities: DataFrame, radius_m: float = 250.0, min_points: int = 5) -> DataFrame:
    """One row for each group of at least ``min_points`` places (distinct coordinates of
    ``amenities``: lat, lon, amenity) that reach each other over steps of at most
    ``radius_m``: its smallest place by lat, then lon, the number of places and of different
    amenities, and the places' mean position."""
    radius = straight_km(radius_m / 1000)
    side = radius / math.sqrt(3) * (1 - 1e-9)    # the longest way through a cube is the radius
    places = amenities.groupBy("lat", "lon").agg(F.collect_set("amenity").alias("kinds"))
    places = materialize(place_cubes(as_boxes(places.select("*", *position(F.col("lat"), F.col("lon"))), AXES), side))
    about = places.groupBy(*CUBE).agg(
        F.count("*").alias("n"), F.min(F.struct("lat", "lon")).alias("first"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"),
        F.array_distinct(F.flatten(F.collect_set("kinds"))).alias("kinds"))
    cubes = materialize(about.join(boxes(places, AXES, *CUBE), list(CUBE)).withColumn("cube", F.monotonically_increasing_id()))
    inside = materialize(places.join(cubes.select("cube", *CUBE), list(CUBE)).select("cube", *(s(a) for a in AXES for s in (lo, hi))))
    groups = connected_groups(linked_cubes(inside, cubes, side, radius))
    joined = cubes.join(groups.withColumnRenamed("node", "cube"), "cube", "left")
    centres = joined.groupBy(F.coalesce("group", "cube").alias("group")).agg(
        F.min("first").alias("first"), F.sum("n").alias("points"), F.size(F.array_distinct(F.flatten(F.collect_set("kinds")))).cast("bigint").alias("amenities"),
        (F.sum("lat") / F.sum("n")).alias("mean_lat"), (F.sum("lon") / F.sum("n")).alias("mean_lon"))
    return centres.where(F.col("points") >= min_points).select(
        F.col("first.lat").alias("first_lat"), F.col("first.lon").alias("first_lon"), "points", "amenities", "mean_lat", "mean_lon")
