"""Batch jobs: each reads the input tables from a folder of Parquet tables
(``amenity_points``, ``geocode_responses``, ``city_boundaries``, ``photos``)
and returns its result as a DataFrame. Jobs that publish files write them
below the shared work folder (see :func:`geoharbor.session.work_dir`) and
return the rows read back from what they wrote.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoharbor.functions.constants import DEFAULT_GEOCODER_URL, UNKNOWN
from geoharbor.operators import access, approx, clusters, enrich as enrich_ops, geocode, layers, quality, repair, reports
from geoharbor.operators import boundaries as boundaries_ops
from geoharbor.operators import classify
from geoharbor.operators import knn as knn_ops
from geoharbor.operators import photos as photos_ops
from geoharbor.session import materialize, work_dir
from geoharbor.sources import files, streams, tables
from geoharbor.streaming import jobs as stream_ops


def output_dir(spark: SparkSession, folder: str, name: str) -> str:
    """The output folder of job ``name`` for the inputs in ``folder``.

    Outputs of different input folders never mix: stored tables that later
    runs merge into (lookups, incremental tables) belong to one input.
    """
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    return work_dir(spark, name, digest)


# ----------------------------------------------------------------- geocoding

def parse_geocode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reply with the city it names, or 'unknown'."""
    return geocode.parse_replies(tables.geocode_responses(spark, folder))


def latest_city_per_point(spark: SparkSession, folder: str) -> DataFrame:
    """Point-to-city lookup from stored replies, merged into a stored table."""
    from geoharbor.plans.lookup import upsert_city_lookup
    replies = tables.geocode_responses(spark, folder)
    path = output_dir(spark, folder, "city_lookup")
    return upsert_city_lookup(spark, geocode.latest_city_per_point(replies), path)


def response_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replies per HTTP status and outcome, with distinct points."""
    return geocode.response_error_summary(tables.geocode_responses(spark, folder))


def geocode_work_list(spark: SparkSession, folder: str,
                      base_url: str = DEFAULT_GEOCODER_URL) -> DataFrame:
    """Kept-amenity points still needing a lookup, with their request URL."""
    return geocode.geocode_work_list(tables.amenity_points(spark, folder),
                                     tables.geocode_responses(spark, folder), base_url)


def count_amenity(spark: SparkSession, folder: str, amenity: str = "bank") -> DataFrame:
    """Raw rows of one amenity (one row, 0 when absent)."""
    return geocode.count_amenity(tables.amenity_points(spark, folder), amenity)


def geocode_one_amenity(spark: SparkSession, folder: str, amenity: str = "bank") -> DataFrame:
    """One amenity's geocoding run: print its row count, label its points from
    stored replies, drop unknowns, overwrite its geocoded folder."""
    points = tables.amenity_points(spark, folder)
    replies = tables.geocode_responses(spark, folder)
    n = geocode.count_amenity(points, amenity).first()["count"]
    print(f"{amenity}: {n} points")
    rows = geocode.geocode_one_amenity(points, replies, amenity)
    path = files.amenity_folder(output_dir(spark, folder, "geocoded_one"), amenity)
    files.write_geocoded(rows, path)
    return files.read_geocoded(spark, path)


def geocode_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """All kept amenities labelled in one pass, one folder per amenity."""
    rows = geocode.geocode_allowlist(tables.amenity_points(spark, folder),
                                     tables.geocode_responses(spark, folder))
    path = output_dir(spark, folder, "geocoded")
    files.write_geocoded_per_amenity(rows, path)
    return files.read_geocoded(spark, path)


def amenity_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept amenity: raw rows, rows with and without a city, cities."""
    replies = tables.geocode_responses(spark, folder)
    return reports.amenity_coverage(tables.amenity_points(spark, folder),
                                    geocode.service_cities(replies))


# ---------------------------------------------------------------- enrichment

def analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis table (not written): kept points, city, rarity, popularity."""
    return enrich_ops.enrich(tables.amenity_points(spark, folder),
                             tables.geocode_responses(spark, folder))


def enrich_points(spark: SparkSession, folder: str) -> DataFrame:
    """Build the analysis table and overwrite its headerless CSV folder."""
    path = output_dir(spark, folder, "enriched")
    files.write_enriched(analysis_table(spark, folder), path)
    return files.read_enriched(spark, path)


def enrich_points_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis table with the row fan-out of plain coordinate joins (k**3 per group)."""
    rows = enrich_ops.enrich_fanout(tables.amenity_points(spark, folder),
                                    tables.geocode_responses(spark, folder))
    path = output_dir(spark, folder, "enriched_fanout")
    files.write_enriched(rows, path)
    return files.read_enriched(spark, path)


# ------------------------------------------------------------------- reports

def amenity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per amenity value, most first; written as one CSV file."""
    report = materialize(reports.rank_amenities(tables.amenity_points(spark, folder)))
    files.write_ranked_report(report, output_dir(spark, folder, "amenity_count"))
    return report


def city_report(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis rows per city, most first; written as one CSV file."""
    report = materialize(reports.rank_cities(analysis_table(spark, folder)))
    files.write_ranked_report(report, output_dir(spark, folder, "all_cities"))
    return report


def merged_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis rows per city after merging alias spellings."""
    return reports.merged_city_report(analysis_table(spark, folder))


def city_amenity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (city, kept amenity) and the amenity's share of the city."""
    return reports.city_amenity_matrix(analysis_table(spark, folder))


def city_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box and mean position of each city's analysis rows."""
    return reports.city_extents(analysis_table(spark, folder))


# ------------------------------------------------------------ plot/map data

def geocoded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Kept-amenity rows with a known service city (not written)."""
    return geocode.geocode_allowlist(tables.amenity_points(spark, folder),
                                     tables.geocode_responses(spark, folder))


def city_scatter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the per-city scatter plot: popular cities, alias spellings merged, colour index."""
    return layers.city_series(analysis_table(spark, folder))


def amenity_scatter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the per-amenity scatter plot: every analysis row, colour index by amenity."""
    return layers.amenity_series(analysis_table(spark, folder))


def marker_layer(spark: SparkSession, folder: str, zoom: int = 11) -> DataFrame:
    """One map marker per geocoded row with its web-map tile."""
    return layers.marker_layer(geocoded_rows(spark, folder), zoom)


def heat_layer(spark: SparkSession, folder: str, zoom: int = 11, cell_px: int = 16) -> DataFrame:
    """Geocoded rows per amenity and 16-pixel web-map cell, the heat-map weights."""
    return layers.heat_layer(geocoded_rows(spark, folder), zoom, cell_px)


def heat_tile_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoded rows per 16-pixel cell at every zoom from 8 to 14."""
    return layers.heat_pyramid(geocoded_rows(spark, folder), 8, 14, 16)


def sample_marker_layer(spark: SparkSession, folder: str, per_tile: int = 50,
                        seed: int = 42) -> DataFrame:
    """A light marker layer: at most ``per_tile`` random markers per amenity and tile."""
    return layers.sample_marker_layer(geocoded_rows(spark, folder), per_tile, 11, seed)


# ------------------------------------------------------------ input quality

def dedupe_poi_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct raw row with its number of copies."""
    return quality.dedupe_points(tables.amenity_points(spark, folder))


def duplicate_location_report(spark: SparkSession, folder: str) -> DataFrame:
    """Places where several raw rows share coordinates and amenity."""
    return quality.duplicate_locations(tables.amenity_points(spark, folder))


def amenity_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Amenity values that exact matching silently drops (case, spaces, ';', empty)."""
    return quality.amenity_spelling_audit(tables.amenity_points(spark, folder))


def validate_poi_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw rows that break the declared schema.

    Writes two tables: passing rows unchanged to ``clean`` and failing rows with their
    reason to ``quarantine``. Prints the count per reason and returns the failing rows.
    """
    clean, failing = quality.split_valid_points(tables.amenity_points(spark, folder))
    root = output_dir(spark, folder, "validated_points")
    clean.write.mode("overwrite").parquet(f"{root}/clean")
    failing.write.mode("overwrite").parquet(f"{root}/quarantine")
    stored = spark.read.schema(failing.schema).parquet(f"{root}/quarantine")
    for row in stored.groupBy("reason").count().orderBy("reason").collect():
        print(f"{row['reason']}: {row['count']}")
    return stored.select("lat", "lon", "timestamp", "amenity", "name", "reason")


def repair_poi_records(spark: SparkSession, folder: str) -> DataFrame:
    """Repair swapped coordinates, odd amenity spellings and repeated rows.

    Writes the repaired rows as an extract that the other jobs can read
    (``amenity_points.parquet`` in the output folder) and the rejected rows, unchanged with
    their reason, beside it; returns the repaired rows with the raw rows behind each.
    """
    repaired, rejected = repair.repair_points(tables.amenity_points(spark, folder), tables.city_boundaries(spark, folder))
    root = output_dir(spark, folder, "repaired_points")
    repaired.write.mode("overwrite").parquet(f"{root}/amenity_points.parquet")
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    return spark.read.schema(repaired.schema).parquet(f"{root}/amenity_points.parquet")


# ------------------------------------------------------------- approximate

def approx_amenity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate rows per amenity value, in bounded memory."""
    return approx.approx_amenity_counts(tables.amenity_points(spark, folder))


def approx_distinct_points_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct places per city of the analysis table."""
    return approx.approx_distinct_points(analysis_table(spark, folder))


def approx_city_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median position of each city's analysis rows."""
    return approx.approx_city_centres(analysis_table(spark, folder))


# ----------------------------------------------------- boundary polygons

def reverse_geocode_points(spark: SparkSession, folder: str) -> DataFrame:
    """City of every distinct point of the extract from the boundary polygons."""
    return boundaries_ops.reverse_geocode_points(tables.amenity_points(spark, folder),
                                                 tables.city_boundaries(spark, folder))


def boundary_geocoded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Kept-amenity rows with their boundary city, unknowns dropped (not written)."""
    kept = geocode.kept_points(tables.amenity_points(spark, folder))
    return boundaries_ops.geocode_by_boundaries(kept, tables.city_boundaries(spark, folder))


def geocode_by_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Label kept-amenity rows by boundary polygon; one folder per amenity."""
    path = output_dir(spark, folder, "geocoded_by_boundaries")
    files.write_geocoded_per_amenity(boundary_geocoded_rows(spark, folder), path)
    return files.read_geocoded(spark, path)


def boundary_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis table with boundary-polygon cities (not written).

    Popularity comes from per-place counts, so the polygon test for it runs
    once per place instead of once per row.
    """
    points = tables.amenity_points(spark, folder)
    bounds = tables.city_boundaries(spark, folder)
    labelled = boundary_geocoded_rows(spark, folder)
    places = enrich_ops.point_counts(geocode.kept_points(points).select("lat", "lon"))
    popularity = enrich_ops.popularity_from_places(
        boundaries_ops.attach_boundary_city(places, bounds))
    return enrich_ops.attach_measures(labelled, points, popularity=popularity)


def enrich_by_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis table from boundary polygons, written as headerless CSV."""
    path = output_dir(spark, folder, "enriched_by_boundaries")
    files.write_enriched(boundary_analysis_table(spark, folder), path)
    return files.read_enriched(spark, path)


def boundary_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis rows per boundary city, most first; written as one CSV file."""
    report = materialize(reports.rank_cities(boundary_analysis_table(spark, folder)))
    files.write_ranked_report(report, output_dir(spark, folder, "boundary_cities"))
    return report


def geocode_agreement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct kept points per (service city, boundary city) pair."""
    points = tables.amenity_points(spark, folder)
    distinct = geocode.kept_points(points).select("lat", "lon").distinct()
    service = geocode.with_service_city(distinct, tables.geocode_responses(spark, folder))
    both = boundaries_ops.attach_boundary_city(
        service.withColumnRenamed("city", "service_city"),
        tables.city_boundaries(spark, folder), out="boundary_city")
    return (both.groupBy("service_city", "boundary_city")
            .agg(F.count(F.lit(1)).alias("points")))


def validate_city_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per polygon: ring length, closed ring, bounding box, overlapping polygons."""
    return boundaries_ops.validate_boundaries(tables.city_boundaries(spark, folder))


# ------------------------------------------------------------------ distances

def amenity_clusters(spark: SparkSession, folder: str, radius_m: float = 250.0, min_points: int = 5) -> DataFrame:
    """Local centres: groups of kept-amenity points joined by short walks, across city borders."""
    return clusters.local_centres(geocode.kept_points(tables.amenity_points(spark, folder)), radius_m, min_points)


def amenity_access_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and kept amenity: average and greatest distance from the city's places to the nearest one."""
    places = reverse_geocode_points(spark, folder).where(F.col("city") != UNKNOWN)
    return access.access_report(places, geocode.kept_points(tables.amenity_points(spark, folder)))


def amenity_nearest_city_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance to the nearest city polygon for kept points that no reply and no polygon places."""
    bounds = tables.city_boundaries(spark, folder)
    kept = geocode.kept_points(tables.amenity_points(spark, folder)).select("lat", "lon").distinct()
    unplaced = geocode.with_service_city(kept, tables.geocode_responses(spark, folder)).where(F.col("city") == UNKNOWN)
    outside = boundaries_ops.attach_boundary_city(unplaced.select("lat", "lon"), bounds).where(F.col("city") == UNKNOWN)
    return access.nearest_city(outside.select("lat", "lon"), bounds)


# -------------------------------------------------------------------- photos

def extract_photo_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Raw GPS and capture-time tags of every JPEG-named photo."""
    return photos_ops.extract_photo_tags(tables.photos(spark, folder))


def locate_photos(spark: SparkSession, folder: str) -> DataFrame:
    """When and where each JPEG-named photo was taken, with a status."""
    return photos_ops.locate_photos(tables.photos(spark, folder))


def located_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Photos with status 'ok' and their position (path, lat, lon)."""
    return (locate_photos(spark, folder).where(F.col("status") == "ok")
            .select("path", "lat", "lon"))


def photo_cities_by_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """City of every located photo from the boundary polygons."""
    return boundaries_ops.attach_boundary_city(located_photos(spark, folder),
                                               tables.city_boundaries(spark, folder))


def photo_nearest_pois(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k nearest distinct kept-amenity points of every located photo."""
    cands = (geocode.kept_points(tables.amenity_points(spark, folder))
             .select("lat", "lon", "amenity").distinct()
             .withColumn("weight", F.lit(1).cast("bigint")))
    queries = located_photos(spark, folder).select(
        "path", F.col("lat").alias("qlat"), F.col("lon").alias("qlon"))
    near = knn_ops.k_nearest(queries, cands, k, ["path"], ["lat", "lon", "amenity"])
    rank = F.row_number().over(Window.partitionBy("path")
                               .orderBy("distance", "lat", "lon", "amenity"))
    return near.select("path", rank.cast("int").alias("rank"), "lat", "lon", "amenity",
                       "distance")


def path_below(folder: str) -> Column:
    """A file's ``path`` without the folder that was listed."""
    root = re.escape(folder.rstrip("/").lstrip("/") + "/")
    return F.regexp_replace(F.col("path"), f"^.*?{root}", "")


def scan_photo_folder(spark: SparkSession, photo_folder: str) -> DataFrame:
    """JPEG files below a folder tree: path below the folder, length, bytes."""
    return files.read_photos(spark, photo_folder).select(
        path_below(photo_folder).alias("rel_path"), "length", "content")


# ------------------------------------------------------------ city models

def labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis rows with their train/validation side, without the counts, which no model uses."""
    return classify.split_rows(geocoded_rows(spark, folder))


def train_valid_split(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis rows with their repeatable train/validation side."""
    return labelled_rows(spark, folder)


def _train_rows(rows: DataFrame) -> DataFrame:
    """Training rows of a labelled table."""
    return rows.where(~F.col("is_valid"))


def _valid_points(rows: DataFrame) -> DataFrame:
    """Distinct validation points of a labelled table."""
    return rows.where(F.col("is_valid")).select("lat", "lon").distinct()


def city_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with their numeric city label."""
    return classify.city_features(_train_rows(labelled_rows(spark, folder)))


def _predict_member(spark: SparkSession, folder: str, member: str) -> DataFrame:
    """Fit one member on training rows and predict every validation point."""
    rows = labelled_rows(spark, folder).persist()
    models = classify.CityModels.fit(_train_rows(rows), members=(member,))
    return (models.predict(_valid_points(rows), members=(member,))
            .select("lat", "lon", member).withColumnRenamed(member, "predicted_city"))


def predict_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """City of each validation point by Gaussian naive Bayes."""
    return _predict_member(spark, folder, "naive_bayes")


def predict_knn(spark: SparkSession, folder: str) -> DataFrame:
    """City of each validation point by the vote of its 5 nearest training rows."""
    return _predict_member(spark, folder, "knn")


def predict_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """City of each validation point by one classification tree grown to purity."""
    return _predict_member(spark, folder, "decision_tree")


def predict_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """City of each validation point by a 100-tree random forest."""
    return _predict_member(spark, folder, "random_forest")


def predict_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """City of each validation point by a one-hidden-layer network."""
    return _predict_member(spark, folder, "mlp")


def vote_city_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Five member predictions and their vote for every validation point
    (the stored models of this input folder, fitted and stored when absent)."""
    rows = labelled_rows(spark, folder).persist()
    models = stored_models(spark, folder)
    return classify.with_vote(models.predict(_valid_points(rows)))


def score_city_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Training and validation accuracy of the vote over all labelled rows
    (the stored models of this input folder, fitted and stored when absent)."""
    rows = labelled_rows(spark, folder).persist()
    models = stored_models(spark, folder)
    votes = materialize(classify.with_vote(models.predict(rows)))
    return classify.accuracy_by_split(rows, votes)


def models_dir(spark: SparkSession, folder: str) -> str:
    """Folder of the city models fitted on ``folder``'s present input files.

    Its name holds a digest of their names, sizes and times, so changed inputs
    never get models fitted on earlier ones.
    """
    files = []
    for table in ("amenity_points", "geocode_responses"):
        meta = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files.append(meta.groupBy(*meta.columns).count())
    digest = files[0].union(files[1]).agg(F.sum(
        F.xxhash64("file_path", "file_size", "file_modification_time", "count")
        .cast("decimal(38,0)")).cast("string")).first()[0]
    return output_dir(spark, folder, f"city_models/{digest}")


def train_city_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the five members once, store them, reload them and report each
    member's and the vote's validation accuracy from the reloaded models."""
    rows = labelled_rows(spark, folder).persist()
    path = models_dir(spark, folder)
    classify.CityModels.fit(_train_rows(rows)).save(path)
    stored = classify.CityModels.load(spark, path)
    preds = materialize(classify.with_vote(stored.predict(_valid_points(rows))))
    valid = rows.where(F.col("is_valid")).select("lat", "lon", "city")
    joined = valid.join(preds, ["lat", "lon"], "left")
    names = list(classify.MEMBERS) + ["ensemble"]
    cols = {m: (m if m != "ensemble" else "predicted_city") for m in names}
    acc = joined.agg(*[F.avg(F.coalesce((F.col("city") == F.col(c)).cast("int"), F.lit(0)))
                       .alias(m) for m, c in cols.items()])
    stack = ", ".join(f"'{m}', `{m}`" for m in names)
    return acc.select(F.expr(f"stack({len(names)}, {stack}) AS (model, valid_accuracy)"))


def stored_models(spark: SparkSession, folder: str) -> "classify.CityModels":
    """The stored city models of ``folder``'s inputs, fitting them if absent."""
    path = models_dir(spark, folder)
    try:
        models = classify.CityModels.load(spark, path)
        if set(classify.MEMBERS) <= set(models.stored_members()):
            return models
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows = labelled_rows(spark, folder)
    classify.CityModels.fit(_train_rows(rows)).save(path)
    return classify.CityModels.load(spark, path)


def fill_unknown_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted city for kept points the stored replies leave unknown."""
    points = tables.amenity_points(spark, folder)
    kept = geocode.kept_points(points).select("lat", "lon").distinct()
    unknown = (geocode.with_service_city(kept, tables.geocode_responses(spark, folder))
               .where(F.col("city") == "unknown").select("lat", "lon"))
    models = stored_models(spark, folder)
    return classify.with_vote(models.predict(unknown)).select("lat", "lon", "predicted_city")


def with_predicted_city(located: DataFrame, models: "classify.CityModels") -> DataFrame:
    """Located photos with the voted city of those that have a position."""
    located = materialize(located)
    votes = classify.with_vote(models.predict(located.where(F.col("status") == "ok")))
    return located.join(votes.select("lat", "lon", "predicted_city"), ["lat", "lon"], "left")


def with_vote_scores(photos: DataFrame, rows: DataFrame, models: "classify.CityModels") -> DataFrame:
    """Every photo row with the vote's accuracy on training and validation rows."""
    votes = materialize(classify.with_vote(models.predict(rows)))
    score = {r["split"]: r["accuracy"] for r in classify.accuracy_by_split(rows, votes).collect()}
    return photos.select("*", F.lit(score.get("train")).cast("double").alias("train_score"),
                         F.lit(score.get("valid")).cast("double").alias("valid_score"))


def predict_photo_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Locate every photo and predict its city with the city vote, fitted
    once on the analysis table (the stored models of this input folder,
    fitted and stored when absent), with the vote's training and validation
    accuracy on every row."""
    rows = labelled_rows(spark, folder).persist()
    models = stored_models(spark, folder)
    photos = with_predicted_city(locate_photos(spark, folder), models)
    return with_vote_scores(photos.select("path", "taken_at", "lat", "lon", "status", "predicted_city"), rows, models)


def photos_per_predicted_city(spark: SparkSession, folder: str) -> DataFrame:
    """Located photos per predicted city."""
    photos = with_predicted_city(locate_photos(spark, folder), stored_models(spark, folder))
    return (photos.where(F.col("status") == "ok").groupBy("predicted_city")
            .agg(F.count(F.lit(1)).alias("photos")))


def photo_trips(spark: SparkSession, folder: str, gap_hours: int = 24,
                root: str = "file:/data/photos/") -> DataFrame:
    """Each camera's photos split into trips by capture time, with the cities
    visited; a camera's photos lie in its own folder below ``root``."""
    photos = materialize(locate_photos(spark, folder).where("taken_at is not null"))
    cities = boundaries_ops.attach_boundary_city(photos, tables.city_boundaries(spark, folder))
    return photos_ops.trips(cities, root, gap_hours)


# ----------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """(table folder, checkpoint folder) of a streaming job."""
    root = output_dir(spark, folder, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_amenity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running rows per amenity value as points arrive."""
    out, ck = _stream_dirs(spark, folder, "stream_amenity_counts")
    points = streams.table_stream(spark, folder, "amenity_points")
    return stream_ops.amenity_counts(points, out, ck)


def stream_daily_amenity_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Edits per UTC day and amenity as points arrive, late edits set aside."""
    root = output_dir(spark, folder, "stream_daily_amenity_edits")
    points = streams.table_stream(spark, folder, "amenity_points")
    return stream_ops.daily_amenity_edits(points, f"{root}/table", f"{root}/set_aside",
                                          f"{root}/emitted_days", f"{root}/checkpoint")


def stream_geocode_points(spark: SparkSession, folder: str) -> DataFrame:
    """Kept-amenity points labelled by boundary polygon as they arrive."""
    out, ck = _stream_dirs(spark, folder, "stream_geocode_points")
    points = streams.table_stream(spark, folder, "amenity_points")
    return stream_ops.geocode_points_stream(points, tables.city_boundaries(spark, folder), out, ck)


def stream_locate_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Time, position and status of each photo as it arrives."""
    out, ck = _stream_dirs(spark, folder, "stream_locate_photos")
    photo_rows = streams.table_stream(spark, folder, "photos")
    return stream_ops.locate_photos_stream(photo_rows, out, ck)


def stream_city_lookup_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The point-to-city lookup upserted from replies as they arrive."""
    out, ck = _stream_dirs(spark, folder, "stream_city_lookup_upsert")
    replies = streams.table_stream(spark, folder, "geocode_responses")
    return stream_ops.city_lookup_stream(replies, out, ck)


def stream_heat_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Heat-map cell weights kept current as points arrive."""
    out, ck = _stream_dirs(spark, folder, "stream_heat_layer")
    points = streams.table_stream(spark, folder, "amenity_points")
    return stream_ops.heat_layer_stream(points, tables.geocode_responses(spark, folder), out, ck)


# ------------------------------------------------------------ file formats

def load_geocoded_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the geocoded rows as one headerless CSV folder per amenity and
    read all folders back in one scan with the fixed geocoded schema."""
    path = output_dir(spark, folder, "geocoded_csv")
    files.write_geocoded_per_amenity(geocoded_rows(spark, folder), path)
    return files.read_geocoded(spark, path)


def load_enriched_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the analysis table as a headerless six-column CSV folder and read
    it back with the fixed analysis schema."""
    path = output_dir(spark, folder, "enriched_csv")
    files.write_enriched(analysis_table(spark, folder), path)
    return files.read_enriched(spark, path)


def enrich_incremental(spark: SparkSession, batches, responses: DataFrame,
                       path: str) -> DataFrame:
    """Merge ``(key, points)`` batches in order into the stored analysis table
    at ``path``; returns the stored table after the last batch."""
    from geoharbor.plans.incremental import IncrementalEnrichment
    store = IncrementalEnrichment(spark, path)
    for key, points in batches:
        store.apply(points, responses, key)
    return store.read()


# ------------------------------------------------------------- whole batch

def refresh_all_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every written output from the raw inputs: geocoded folders,
    the analysis table, reports, plot series, map layers, photo locations and
    predictions. Returns one row per output with its folder and row count."""
    root = output_dir(spark, folder, "refresh")
    written = []

    def keep(name: str, df: DataFrame, path: str) -> None:
        written.append((name, path, spark.read.parquet(path).count()
                        if df is None else df.count()))

    geocoded = geocoded_rows(spark, folder).persist()
    files.write_geocoded_per_amenity(geocoded, f"{root}/geocoded")
    keep("geocoded", files.read_geocoded(spark, f"{root}/geocoded"), f"{root}/geocoded")
    enriched_path = f"{root}/enriched"
    files.write_enriched(analysis_table(spark, folder), enriched_path)
    enriched = files.read_enriched(spark, enriched_path).persist()
    keep("enriched", enriched, enriched_path)
    amenity = reports.rank_amenities(tables.amenity_points(spark, folder))
    files.write_ranked_report(amenity, f"{root}/amenity_count")
    keep("amenity_count", amenity, f"{root}/amenity_count")
    cities = reports.rank_cities(enriched)
    files.write_ranked_report(cities, f"{root}/all_cities")
    keep("all_cities", cities, f"{root}/all_cities")
    for name, df in (("city_series", layers.city_series(enriched)),
                     ("amenity_series", layers.amenity_series(enriched)),
                     ("heat_layer", layers.heat_layer(geocoded)),
                     ("heat_pyramid", layers.heat_pyramid(geocoded))):
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        keep(name, None, f"{root}/{name}")
    layers.write_marker_layer(layers.marker_layer(geocoded), f"{root}/marker_layer")
    keep("marker_layer", None, f"{root}/marker_layer")
    predictions = predict_photo_cities(spark, folder)
    predictions.write.mode("overwrite").parquet(f"{root}/photo_cities")
    keep("photo_cities", None, f"{root}/photo_cities")
    geocoded.unpersist()
    enriched.unpersist()
    return spark.createDataFrame(written, "output string, path string, rows bigint")


def city_density_per_km2(spark: SparkSession, folder: str) -> DataFrame:
    """Boundary-city analysis rows per square kilometre of the city's polygons."""
    return boundaries_ops.city_density(boundary_analysis_table(spark, folder),
                                       tables.city_boundaries(spark, folder))


def photo_folder_report(spark: SparkSession, folder: str) -> DataFrame:
    """Located, unlocated and damaged photos per folder of the collection."""
    return photos_ops.photo_folder_report(locate_photos(spark, folder))
