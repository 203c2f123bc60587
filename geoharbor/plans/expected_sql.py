"""Expected results (DuckDB SQL) stating what several jobs return.

The tests run these statements over the same Parquet tables, registered as
views under their table names, and compare the rows with the Spark jobs.
Each constant is named for what it computes; the shared building blocks
(service city per point, analysis table) are common table expressions.
"""

from __future__ import annotations

KEPT_LIST_SQL = ("'atm', 'bank', 'college', 'ferry_terminal', 'library', 'police', 'pub', "
                 "'school', 'theatre', 'dentist', 'fast_food', 'parking', 'pharmacy'")

# City named by each reply: first place's `city` when the body is JSON and
# that value is a string; NULL otherwise.
REPLY_CITY_SQL = """
CASE WHEN http_status = 200 AND json_valid(body) THEN
  CASE WHEN json_type(CAST(body AS JSON), '$.results[0].city') = 'VARCHAR'
       THEN json_extract_string(CAST(body AS JSON), '$.results[0].city') END END
"""

# Common blocks: latest successful reply per point, kept rows, analysis table.
ANALYSIS_CTES_SQL = f"""
WITH reply AS (
  SELECT lat, lon, requested_at, request_id, {REPLY_CITY_SQL} AS city
  FROM geocode_responses WHERE http_status = 200 AND body IS NOT NULL
), latest AS (
  SELECT lat, lon, coalesce(city, 'unknown') AS city FROM reply
  QUALIFY row_number() OVER (PARTITION BY lat, lon
                             ORDER BY requested_at DESC, request_id DESC) = 1
), kept AS (
  SELECT lat, lon, amenity FROM amenity_points
  WHERE amenity IN ({KEPT_LIST_SQL}) AND lat IS NOT NULL AND lon IS NOT NULL
), geocoded AS (
  SELECT k.lat, k.lon, k.amenity, l.city
  FROM kept k JOIN latest l ON k.lat = l.lat AND k.lon = l.lon
  WHERE l.city <> 'unknown'
), rarity AS (
  SELECT amenity, count(*) AS rarity FROM amenity_points GROUP BY amenity
), popularity AS (
  SELECT city, count(*) AS popularity FROM geocoded GROUP BY city
), analysis AS (
  SELECT g.lat, g.lon, g.city, r.rarity, g.amenity, p.popularity
  FROM geocoded g JOIN rarity r ON g.amenity = r.amenity
  JOIN popularity p ON g.city = p.city
)
"""

ANALYSIS_TABLE_SQL = ANALYSIS_CTES_SQL + "SELECT * FROM analysis"

ANALYSIS_TABLE_FANOUT_SQL = ANALYSIS_CTES_SQL + """
, grp AS (
  SELECT lat, lon, amenity, city, count(*) AS k FROM geocoded GROUP BY ALL
), pop3 AS (SELECT city, sum(k * k * k) AS popularity FROM grp GROUP BY city)
SELECT g.lat, g.lon, g.city, r.rarity, g.amenity, p.popularity
FROM grp g JOIN rarity r ON g.amenity = r.amenity JOIN pop3 p ON g.city = p.city,
     range(g.k * g.k * g.k)
"""

REPLY_CITIES_SQL = f"""
SELECT request_id, lat, lon, requested_at, http_status,
       coalesce({REPLY_CITY_SQL}, 'unknown') AS city
FROM geocode_responses
"""

LATEST_CITY_PER_POINT_SQL = f"""
WITH pts AS (SELECT DISTINCT lat, lon FROM geocode_responses),
ok AS (
  SELECT lat, lon, request_id, requested_at, coalesce({REPLY_CITY_SQL}, 'unknown') AS city
  FROM geocode_responses WHERE http_status = 200 AND body IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lat, lon
                             ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT p.lat, p.lon, coalesce(o.city, 'unknown') AS city, o.request_id, o.requested_at
FROM pts p LEFT JOIN ok o ON p.lat = o.lat AND p.lon = o.lon
"""

REPLY_OUTCOME_SUMMARY_SQL = """
SELECT http_status,
  CASE WHEN body IS NULL THEN 'no_body'
       WHEN NOT json_valid(body) THEN 'not_json'
       WHEN coalesce(json_type(CAST(body AS JSON), '$.results'), '') <> 'ARRAY'
            OR json_array_length(CAST(body AS JSON), '$.results') = 0 THEN 'no_results'
       WHEN coalesce(json_type(CAST(body AS JSON), '$.results[0].city'), '') <> 'VARCHAR'
            THEN 'no_city'
       ELSE 'city' END AS outcome,
  count(*) AS rows, count(DISTINCT (lat, lon)) AS points
FROM geocode_responses GROUP BY ALL
"""

GEOCODE_WORK_LIST_SQL = f"""
WITH todo AS (
  SELECT DISTINCT lat, lon FROM amenity_points
  WHERE amenity IN ({KEPT_LIST_SQL}) AND lat IS NOT NULL AND lon IS NOT NULL
), done AS (
  SELECT DISTINCT lat, lon FROM geocode_responses
  WHERE http_status = 200 AND json_valid(body)
)
SELECT t.lat, t.lon,
  'https://geocoder.invalid/v1/geocode/reverse?lat=' || CAST(t.lat AS VARCHAR)
  || '&lon=' || CAST(t.lon AS VARCHAR) || '&format=json' AS url
FROM todo t ANTI JOIN done d ON t.lat = d.lat AND t.lon = d.lon
"""

COUNT_BANK_SQL = "SELECT 'bank' AS amenity, count(*) AS count FROM amenity_points WHERE amenity = 'bank'"

GEOCODE_BANK_SQL = ANALYSIS_CTES_SQL + """
, bank AS (SELECT lat, lon, amenity FROM kept WHERE amenity = 'bank'),
copies AS (SELECT lat, lon, count(*) AS k FROM bank GROUP BY lat, lon)
SELECT b.lat, b.lon, b.amenity, l.city
FROM bank b JOIN latest l ON b.lat = l.lat AND b.lon = l.lon
JOIN copies c ON b.lat = c.lat AND b.lon = c.lon, range(c.k)
WHERE l.city <> 'unknown'
"""

GEOCODED_ROWS_SQL = ANALYSIS_CTES_SQL + "SELECT lat, lon, amenity, city FROM geocoded"

AMENITY_COVERAGE_SQL = ANALYSIS_CTES_SQL + f"""
, names AS (SELECT unnest([{KEPT_LIST_SQL}]) AS amenity),
rows_ AS (
  SELECT a.amenity, a.lat, a.lon, l.city FROM amenity_points a
  LEFT JOIN latest l ON a.lat = l.lat AND a.lon = l.lon
  WHERE a.amenity IN ({KEPT_LIST_SQL})
)
SELECT n.amenity,
  count(r.amenity) AS pois,
  count(*) FILTER (WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL
                   AND coalesce(r.city, 'unknown') <> 'unknown') AS geocoded,
  count(*) FILTER (WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL
                   AND coalesce(r.city, 'unknown') = 'unknown') AS unknown,
  count(DISTINCT r.city) FILTER (WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL
                   AND coalesce(r.city, 'unknown') <> 'unknown') AS cities
FROM names n LEFT JOIN rows_ r ON n.amenity = r.amenity GROUP BY n.amenity
"""

AMENITY_REPORT_SQL = """
SELECT amenity, count(*) AS rarity FROM amenity_points GROUP BY amenity
ORDER BY rarity DESC, amenity ASC NULLS LAST
"""

CITY_REPORT_SQL = ANALYSIS_CTES_SQL + """
SELECT city, count(*) AS popularity FROM analysis GROUP BY city
ORDER BY popularity DESC, city
"""

MERGED_CITY_REPORT_SQL = ANALYSIS_CTES_SQL + """
SELECT CASE WHEN city IN ('Township of Langley', 'City of Langley') THEN 'Langley'
            WHEN city IN ('District of North Vancouver', 'North Vancouver') THEN 'North Vancouver'
            ELSE city END AS series,
       count(*) AS popularity
FROM analysis GROUP BY ALL ORDER BY popularity DESC, series
"""

CITY_AMENITY_MATRIX_SQL = ANALYSIS_CTES_SQL + """
SELECT city, amenity, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM analysis GROUP BY city, amenity
"""

CITY_EXTENTS_SQL = ANALYSIS_CTES_SQL + """
SELECT city, count(*) AS n, min(lat) AS min_lat, max(lat) AS max_lat,
       min(lon) AS min_lon, max(lon) AS max_lon, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM analysis GROUP BY city
"""

CITY_SCATTER_SERIES_SQL = ANALYSIS_CTES_SQL + """
, spelling(city, series, series_index) AS (VALUES
  ('Vancouver', 'Vancouver', 0), ('Surrey', 'Surrey', 1), ('Burnaby', 'Burnaby', 2),
  ('Abbotsford', 'Abbotsford', 3), ('Richmond', 'Richmond', 4), ('Delta', 'Delta', 5),
  ('Coquitlam', 'Coquitlam', 6), ('Township of Langley', 'Langley', 7),
  ('City of Langley', 'Langley', 7), ('New Westminster', 'New Westminster', 8),
  ('West Vancouver', 'West Vancouver', 9),
  ('District of North Vancouver', 'North Vancouver', 10),
  ('North Vancouver', 'North Vancouver', 10), ('Port Coquitlam', 'Port Coquitlam', 11),
  ('Port Moody', 'Port Moody', 12), ('Maple Ridge', 'Maple Ridge', 13),
  ('Mission', 'Mission', 14), ('Electoral Area A', 'Electoral Area A', 15),
  ('White Rock', 'White Rock', 16))
SELECT s.series, CAST(s.series_index AS INTEGER) AS series_index, a.lat, a.lon
FROM analysis a JOIN spelling s ON a.city = s.city WHERE a.popularity > 20
"""

AMENITY_SCATTER_SERIES_SQL = ANALYSIS_CTES_SQL + f"""
SELECT amenity AS series,
       CAST(list_position([{KEPT_LIST_SQL}], amenity) - 1 AS INTEGER) AS series_index, lat, lon
FROM analysis
"""


def _pixel_sql(zoom: int, cell: int, axis: str) -> str:
    s = 256 * 2 ** zoom
    if axis == "x":
        px = f"{s}.0 * (lon + 180.0) / 360.0"
    else:
        px = (f"{s}.0 * (1.0 - asinh(tan(radians(least(greatest(lat, -85.0511), 85.0511))))"
              f" / pi()) / 2.0")
    last = -(-s // cell) - 1
    return f"CAST(least(floor(greatest({px}, 0.0) / {cell}.0), {last}) AS BIGINT)"


MARKER_LAYER_SQL = ANALYSIS_CTES_SQL + f"""
SELECT amenity, 11 AS zoom, {_pixel_sql(11, 256, 'x')} AS tile_x,
       {_pixel_sql(11, 256, 'y')} AS tile_y, lat, lon
FROM geocoded
"""

HEAT_LAYER_SQL = ANALYSIS_CTES_SQL + f"""
SELECT amenity, 11 AS zoom, {_pixel_sql(11, 16, 'x')} AS cell_x,
       {_pixel_sql(11, 16, 'y')} AS cell_y, count(*) AS weight
FROM geocoded GROUP BY ALL
"""

HEAT_TILE_PYRAMID_SQL = ANALYSIS_CTES_SQL + " UNION ALL ".join(
    f"""SELECT {z} AS zoom, {_pixel_sql(z, 16, 'x')} AS cell_x,
       {_pixel_sql(z, 16, 'y')} AS cell_y, count(*) AS weight FROM geocoded GROUP BY ALL
""" for z in range(8, 15))

DEDUPED_POINTS_SQL = """
SELECT lat, lon, timestamp, amenity, name, map_from_entries(t) AS tags, count(*) AS copies
FROM (SELECT *, list_sort(map_entries(tags)) AS t FROM amenity_points)
GROUP BY lat, lon, timestamp, amenity, name, t
"""

DUPLICATE_LOCATIONS_SQL = """
WITH d AS (
  SELECT lat, lon, timestamp, amenity, name, list_sort(map_entries(tags)) AS t, count(*) AS c
  FROM amenity_points WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
)
SELECT lat, lon, amenity, sum(c) AS rows, count(DISTINCT name) AS distinct_names,
       sum(c) - count(*) AS exact_copies
FROM d GROUP BY lat, lon, amenity HAVING sum(c) >= 2
"""

AMENITY_SPELLING_AUDIT_SQL = f"""
WITH c AS (
  SELECT amenity, count(*) AS rows,
         lower(regexp_replace(amenity, '^\\s+|\\s+$', '', 'g')) AS normalized
  FROM amenity_points WHERE amenity IS NOT NULL GROUP BY amenity
)
SELECT amenity, rows, normalized, normalized IN ({KEPT_LIST_SQL}) AS matches_kept
FROM c WHERE amenity = '' OR contains(amenity, ';') OR amenity <> normalized
"""

QUARANTINED_POINTS_SQL = """
SELECT * FROM (
  SELECT lat, lon, timestamp, amenity, name,
    CASE WHEN lat IS NULL THEN 'missing_lat' WHEN lon IS NULL THEN 'missing_lon'
         WHEN timestamp IS NULL THEN 'missing_timestamp'
         WHEN amenity IS NULL THEN 'missing_amenity' WHEN tags IS NULL THEN 'missing_tags'
         WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'bad_coordinates'
    END AS reason
  FROM amenity_points) WHERE reason IS NOT NULL
"""

REPAIRED_POINTS_SQL = """
WITH area AS (
  SELECT min(list_min(ring_lat)) AS s, max(list_max(ring_lat)) AS n,
         min(list_min(ring_lon)) AS w, max(list_max(ring_lon)) AS e FROM city_boundaries
), checked AS (
  SELECT p.*, lat BETWEEN s AND n AND lon BETWEEN w AND e AS kept,
         lon BETWEEN s AND n AND lat BETWEEN w AND e AS swapped,
         list_distinct(list_filter(list_transform(string_split(amenity, ';'), lambda x: regexp_replace(
           regexp_replace(lower(x), '^\\s+|\\s+$', '', 'g'), '\\s+', '_', 'g')), lambda x: x <> '')) AS parts
  FROM amenity_points p, area
), good AS (
  SELECT CASE WHEN kept THEN lat ELSE lon END AS lat, CASE WHEN kept THEN lon ELSE lat END AS lon,
         timestamp, unnest(parts) AS amenity, name, list_sort(map_entries(tags)) AS t
  FROM checked WHERE kept OR swapped
)
SELECT lat, lon, timestamp, amenity, name, map_from_entries(t) AS tags, count(*) AS source_rows
FROM good GROUP BY ALL
"""


# Boundary city of points: smallest city name among rings containing the
# point (even-odd rule, edges included), 'unknown' when none does.
BOUNDARY_CTES_SQL = """
edges AS (
  SELECT boundary_id, city, min_lat, max_lat, min_lon, max_lon,
         ring_lat[i] AS y1, ring_lon[i] AS x1, ring_lat[i + 1] AS y2, ring_lon[i + 1] AS x2
  FROM city_boundaries, range(1, len(ring_lat)) t(i)
), cand AS (
  SELECT p.lat, p.lon, e.* FROM pts p JOIN edges e
  ON p.lat BETWEEN e.min_lat AND e.max_lat AND p.lon BETWEEN e.min_lon AND e.max_lon
), per_poly AS (
  SELECT lat, lon, boundary_id, city,
    bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
            AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
    sum(CASE WHEN (y1 > lat) <> (y2 > lat)
             AND lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1 THEN 1 ELSE 0 END) AS crossings
  FROM cand GROUP BY lat, lon, boundary_id, city
), inside AS (
  SELECT lat, lon, min(city) AS city FROM per_poly
  WHERE on_edge OR crossings % 2 = 1 GROUP BY lat, lon
), boundary_city AS (
  SELECT p.lat, p.lon, coalesce(i.city, 'unknown') AS city
  FROM pts p LEFT JOIN inside i ON p.lat = i.lat AND p.lon = i.lon
)
"""

POINT_BOUNDARY_CITY_SQL = """
WITH pts AS (SELECT DISTINCT lat, lon FROM amenity_points
             WHERE lat IS NOT NULL AND lon IS NOT NULL),
""" + BOUNDARY_CTES_SQL + "SELECT * FROM boundary_city"

BOUNDARY_GEOCODED_CTES_SQL = f"""
WITH pts AS (SELECT DISTINCT lat, lon FROM amenity_points
             WHERE amenity IN ({KEPT_LIST_SQL}) AND lat IS NOT NULL AND lon IS NOT NULL),
""" + BOUNDARY_CTES_SQL + f"""
, bgeo AS (
  SELECT a.lat, a.lon, a.amenity, b.city FROM amenity_points a
  JOIN boundary_city b ON a.lat = b.lat AND a.lon = b.lon
  WHERE a.amenity IN ({KEPT_LIST_SQL}) AND b.city <> 'unknown'
), brarity AS (SELECT amenity, count(*) AS rarity FROM amenity_points GROUP BY amenity),
bpop AS (SELECT city, count(*) AS popularity FROM bgeo GROUP BY city),
banalysis AS (
  SELECT g.lat, g.lon, g.city, r.rarity, g.amenity, p.popularity
  FROM bgeo g JOIN brarity r ON g.amenity = r.amenity JOIN bpop p ON g.city = p.city
)
"""

BOUNDARY_GEOCODED_ROWS_SQL = BOUNDARY_GEOCODED_CTES_SQL + "SELECT lat, lon, amenity, city FROM bgeo"

BOUNDARY_ANALYSIS_TABLE_SQL = BOUNDARY_GEOCODED_CTES_SQL + "SELECT * FROM banalysis"

BOUNDARY_CITY_REPORT_SQL = BOUNDARY_GEOCODED_CTES_SQL + """
SELECT city, count(*) AS popularity FROM banalysis GROUP BY city ORDER BY popularity DESC, city
"""

GEOCODE_AGREEMENT_SQL = ANALYSIS_CTES_SQL.rstrip() + f"""
, pts AS (SELECT DISTINCT lat, lon FROM kept),
""" + BOUNDARY_CTES_SQL + """
SELECT coalesce(l.city, 'unknown') AS service_city, b.city AS boundary_city, count(*) AS points
FROM boundary_city b LEFT JOIN latest l ON b.lat = l.lat AND b.lon = l.lon
GROUP BY ALL
"""

# Great-circle distance in km on a sphere of radius 6371 km.
KM_MACRO_SQL = """
12742 * asin(sqrt(least(1, sin(radians({b}.lat - {a}.lat) / 2) ** 2
  + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({b}.lon - {a}.lon) / 2) ** 2)))
"""

ACCESS_REPORT_SQL = POINT_BOUNDARY_CITY_SQL.replace("SELECT * FROM boundary_city", "") + f"""
, kinds AS (SELECT DISTINCT lat, lon, amenity FROM amenity_points
            WHERE amenity IN ({KEPT_LIST_SQL}) AND lat IS NOT NULL AND lon IS NOT NULL),
near AS (
  SELECT p.lat, p.lon, p.city, k.amenity, min({KM_MACRO_SQL.format(a='p', b='k')}) AS km
  FROM boundary_city p, kinds k WHERE p.city <> 'unknown' GROUP BY ALL
)
SELECT city, amenity, count(*) AS places, avg(km) AS mean_km, max(km) AS max_km FROM near GROUP BY ALL
"""

NEAREST_CITY_SQL = ANALYSIS_CTES_SQL.rstrip() + """
, pts AS (SELECT DISTINCT lat, lon FROM kept),
""" + BOUNDARY_CTES_SQL + """
, outside AS (
  SELECT b.lat, b.lon FROM boundary_city b LEFT JOIN latest l ON b.lat = l.lat AND b.lon = l.lon
  WHERE b.city = 'unknown' AND coalesce(l.city, 'unknown') = 'unknown'
), along AS (
  SELECT p.lat, p.lon, e.city, y1, x1, y2 - y1 AS dy, x2 - x1 AS dx,
    greatest(0, least(1, coalesce(((p.lat - y1) * (y2 - y1) + (p.lon - x1) * (x2 - x1))
      / nullif((y2 - y1) ** 2 + (x2 - x1) ** 2, 0), 0))) AS t
  FROM outside p, edges e
), each_city AS (
  SELECT lat, lon, city, min(sqrt((lat - y1 - t * dy) ** 2 + (lon - x1 - t * dx) ** 2)) AS d
  FROM along GROUP BY lat, lon, city
), least_d AS (SELECT lat, lon, min(d) AS distance FROM each_city GROUP BY lat, lon)
SELECT c.lat, c.lon, min(c.city) AS nearest_city, any_value(m.distance) AS distance
FROM each_city c JOIN least_d m ON c.lat = m.lat AND c.lon = m.lon
WHERE c.d - m.distance < 1e-9 GROUP BY c.lat, c.lon
"""

CLUSTERS_SQL = f"""
WITH RECURSIVE kept AS (
  SELECT DISTINCT lat, lon, amenity FROM amenity_points
  WHERE amenity IN ({KEPT_LIST_SQL}) AND lat IS NOT NULL AND lon IS NOT NULL
), places AS (
  SELECT row_number() OVER (ORDER BY lat, lon) AS id, * FROM (SELECT DISTINCT lat, lon FROM kept)
), links AS (
  SELECT a.id AS a, b.id AS b FROM places a JOIN places b
  ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003 AND {KM_MACRO_SQL.format(a='a', b='b')} <= 0.25
), reached AS (
  SELECT id AS root, id FROM places UNION SELECT r.root, l.b FROM reached r JOIN links l ON r.id = l.a
), member AS (SELECT id, min(root) AS root FROM reached GROUP BY id)
SELECT f.lat AS first_lat, f.lon AS first_lon, count(DISTINCT p.id) AS points, count(DISTINCT k.amenity) AS amenities,
  (SELECT avg(q.lat) FROM member n JOIN places q ON n.id = q.id WHERE n.root = f.id) AS mean_lat,
  (SELECT avg(q.lon) FROM member n JOIN places q ON n.id = q.id WHERE n.root = f.id) AS mean_lon
FROM member m JOIN places p ON m.id = p.id JOIN places f ON m.root = f.id
JOIN kept k ON k.lat = p.lat AND k.lon = p.lon
GROUP BY f.id, f.lat, f.lon HAVING count(DISTINCT p.id) >= 5
"""


# Train/validation side of each analysis row (hash of fixed-point coordinates).
SPLIT_CTES_SQL = ANALYSIS_CTES_SQL + """
, labelled AS (
  SELECT lat, lon, city, amenity,
    ((CAST(round((lat + 90) * 1e7) AS BIGINT) * 7919
      + CAST(round((lon + 180) * 1e7) AS BIGINT) * 104729) % 1000003) % 4 = 0 AS is_valid
  FROM analysis
), train AS (SELECT * FROM labelled WHERE NOT is_valid)
"""

SPLIT_ROWS_SQL = SPLIT_CTES_SQL + "SELECT lat, lon, city, amenity, is_valid FROM labelled"

CITY_FEATURES_SQL = SPLIT_CTES_SQL + """
, labels AS (SELECT city, CAST(row_number() OVER (ORDER BY city) - 1 AS INTEGER) AS label
             FROM (SELECT DISTINCT city FROM train))
SELECT t.lat, t.lon, t.city, l.label FROM train t JOIN labels l ON t.city = l.city
"""

# Closed-form Gaussian naive Bayes: empirical priors, per-city means and
# population variances plus 1e-9 times the largest feature variance.
NAIVE_BAYES_SCORES_SQL = SPLIT_CTES_SQL + """
, eps AS (SELECT 1e-9 * greatest(var_pop(lat), var_pop(lon)) AS e,
                 CAST(count(*) AS DOUBLE) AS n FROM train),
stats AS (
  SELECT city, count(*) / any_value(n) AS prior,
         avg(lat) AS mlat, var_pop(lat) + any_value(e) AS vlat,
         avg(lon) AS mlon, var_pop(lon) + any_value(e) AS vlon
  FROM train, eps GROUP BY city
), q AS (SELECT DISTINCT lat, lon FROM labelled WHERE is_valid),
scored AS (
  SELECT q.lat, q.lon, s.city,
    ln(s.prior) - 0.5 * ln(2 * pi() * s.vlat) - (q.lat - s.mlat) * (q.lat - s.mlat) / (2 * s.vlat)
                - 0.5 * ln(2 * pi() * s.vlon) - (q.lon - s.mlon) * (q.lon - s.mlon) / (2 * s.vlon)
      AS score
  FROM q, stats s
)
"""

NAIVE_BAYES_PREDICTIONS_SQL = NAIVE_BAYES_SCORES_SQL + """
SELECT lat, lon, first(city ORDER BY score DESC, city) AS predicted_city
FROM scored GROUP BY lat, lon
"""


def all_sql() -> dict[str, str]:
    """Expected-result SQL by job name."""
    return {
        "enrich_points": ANALYSIS_TABLE_SQL,
        "enrich_points_fanout": ANALYSIS_TABLE_FANOUT_SQL,
        "parse_geocode_responses": REPLY_CITIES_SQL,
        "latest_city_per_point": LATEST_CITY_PER_POINT_SQL,
        "response_error_summary": REPLY_OUTCOME_SUMMARY_SQL,
        "geocode_work_list": GEOCODE_WORK_LIST_SQL,
        "count_amenity": COUNT_BANK_SQL,
        "geocode_one_amenity": GEOCODE_BANK_SQL,
        "geocode_allowlist": GEOCODED_ROWS_SQL,
        "amenity_coverage_report": AMENITY_COVERAGE_SQL,
        "amenity_report": AMENITY_REPORT_SQL,
        "city_report": CITY_REPORT_SQL,
        "merged_city_report": MERGED_CITY_REPORT_SQL,
        "city_amenity_matrix": CITY_AMENITY_MATRIX_SQL,
        "city_extents": CITY_EXTENTS_SQL,
        "city_scatter_series": CITY_SCATTER_SERIES_SQL,
        "amenity_scatter_series": AMENITY_SCATTER_SERIES_SQL,
        "marker_layer": MARKER_LAYER_SQL,
        "heat_layer": HEAT_LAYER_SQL,
        "heat_tile_pyramid": HEAT_TILE_PYRAMID_SQL,
        "dedupe_poi_records": DEDUPED_POINTS_SQL,
        "duplicate_location_report": DUPLICATE_LOCATIONS_SQL,
        "amenity_spelling_audit": AMENITY_SPELLING_AUDIT_SQL,
        "validate_poi_records": QUARANTINED_POINTS_SQL,
        "repair_poi_records": REPAIRED_POINTS_SQL,
        "reverse_geocode_points": POINT_BOUNDARY_CITY_SQL,
        "geocode_by_boundaries": BOUNDARY_GEOCODED_ROWS_SQL,
        "enrich_by_boundaries": BOUNDARY_ANALYSIS_TABLE_SQL,
        "boundary_city_report": BOUNDARY_CITY_REPORT_SQL,
        "geocode_agreement_report": GEOCODE_AGREEMENT_SQL,
        "amenity_access_report": ACCESS_REPORT_SQL,
        "amenity_nearest_city_distance": NEAREST_CITY_SQL,
        "amenity_clusters": CLUSTERS_SQL,
        "train_valid_split": SPLIT_ROWS_SQL,
        "city_features": CITY_FEATURES_SQL,
        "predict_naive_bayes": NAIVE_BAYES_PREDICTIONS_SQL,
    }
