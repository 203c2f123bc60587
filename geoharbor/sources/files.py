"""Text and binary files: raw point JSON, headerless CSV folders, photos.

Every read uses a fixed schema (never inference) and accepts many paths in
one scan, so a folder per amenity is read as one relation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharbor.functions.constants import JPEG_SUFFIXES
from geoharbor.schemas import ENRICHED, GEOCODED, POINTS

# CSV options that keep text byte-exact: quotes and commas inside a value are
# escaped, no value is trimmed.
_CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_points_json(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Raw points from JSON lines (plain or gzipped, by file extension).

    A missing field reads as null and a malformed line as an all-null row
    (permissive mode), so one bad line never fails the scan. Gzip files are
    not splittable; deliver many files to spread the scan over tasks.
    """
    return (spark.read.schema(POINTS)
            .option("mode", "PERMISSIVE")
            .json(_as_list(paths)))


def write_points_json(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Points as JSON lines, null fields omitted, timestamps as ISO-8601 UTC."""
    (df.write.mode("overwrite")
     .option("compression", compression)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .json(path))


def _write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


# The writer leaves a null field empty and writes an empty string as "".
# Reading, only an unquoted empty field is null: the reader's null marker is
# set to a character that never occurs in text, because otherwise a quoted
# empty string would also equal the (empty) null marker.
# Quoted values may hold line breaks; rows end in line feeds alone, so a
# carriage return inside a value stays one.
_CSV_READ_OPTIONS = {"nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "lineSep": "\n"}


def _read_csv(spark: SparkSession, schema, paths: str | Iterable[str]) -> DataFrame:
    return (spark.read.schema(schema).options(**_CSV_OPTIONS).options(**_CSV_READ_OPTIONS)
            .option("mode", "PERMISSIVE").csv(_as_list(paths)))


def write_geocoded(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a headerless CSV folder lat,lon,amenity,city."""
    _write_csv(df.select(*GEOCODED.fieldNames()), path, single_file)


def read_geocoded(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read geocoded CSV folders, or a folder holding one for each amenity, in one scan,
    columns bound by position.

    A folder that does not exist is an error, never an empty result.
    """
    return _read_csv(spark, GEOCODED, paths).select(*GEOCODED.fieldNames())


def amenity_folder(root: str, amenity: str) -> str:
    """The geocoded folder of one amenity below ``root``."""
    return f"{root.rstrip('/')}/folder={amenity}"


def write_geocoded_per_amenity(df: DataFrame, root: str) -> None:
    """Replace ``root`` by one headerless geocoded folder for each amenity that has rows.

    One write does all folders. Rows are first brought together by amenity, in
    pieces of about equal size, so neither many tiny files nor one huge file arise.
    """
    rows = df.select(*GEOCODED.fieldNames()).hint("rebalance", "amenity")
    (rows.withColumn("folder", F.col("amenity")).write.mode("overwrite")
     .partitionBy("folder").options(**_CSV_OPTIONS).csv(root))


def write_enriched(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a headerless CSV folder lat,lon,city,rarity,amenity,popularity."""
    _write_csv(df.select(*ENRICHED.fieldNames()), path, single_file)


def read_enriched(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read the analysis table from headerless CSV (third column is city)."""
    return _read_csv(spark, ENRICHED, paths)


def write_ranked_report(df: DataFrame, path: str) -> None:
    """Overwrite a folder holding one headerless CSV file ``name,count``,
    most frequent first, ties by name in code-point order, null last.

    Reports hold one row per amenity or city, so one writer task is cheap;
    the sort runs inside that task so the file keeps its order.
    """
    name, count = df.columns[:2]
    _write_csv(df.coalesce(1).sortWithinPartitions(F.desc(count), F.asc_nulls_last(name)),
               path)


JPEG_GLOB = "*.{jpg,jpeg,JPG,JPEG}"


def is_jpeg_name(path: Column) -> Column:
    """True when a path ends in .jpg, .jpeg, .JPG or .JPEG (exact case)."""
    cond = F.lit(False)
    for suffix in JPEG_SUFFIXES:
        cond = cond | path.endswith(suffix)
    return cond


def read_photos(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List a folder tree of photos and load the bytes of JPEG names only.

    Names are tested when the folder is listed, so the bytes of other files
    are never read, however large they are.
    """
    listed = (spark.read.format("binaryFile")
              .option("recursiveFileLookup", str(recursive).lower())
              .option("pathGlobFilter", JPEG_GLOB)
              .load(folder))
    return listed.where(is_jpeg_name(F.col("path")))


def list_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Path, time and length of the JPEG names in a folder tree; no file is opened."""
    return read_photos(spark, folder).select("path", "modificationTime", "length")


def ranged_reader(path: str, length: int, ahead: int = 4096) -> Callable[[int, int], bytes]:
    """A function ``read(position, size)`` over the file at ``path`` (a URI as Spark lists it).

    Reads are rounded up to ``ahead`` bytes, so the headers at a file's start
    cost one request. Any store that pyarrow knows can hold the file.
    """
    scheme, _, rest = path.partition(":")
    store, name = fs.FileSystem.from_uri(f"{scheme}://{quote(rest[2:] if rest.startswith('//') else rest)}")
    start, held = 0, b""

    def read(position: int, size: int) -> bytes:
        nonlocal start, held
        if position < start or position + size > start + len(held):
            with store.open_input_file(name) as file:
                start, held = position, file.read_at(min(max(size, ahead), length - position), position)
        return held[position - start:position - start + size]

    return read
