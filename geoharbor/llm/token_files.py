"""Token ids of a corpus as Parquet files made for selective reads.

One row per document, in ascending id order over all files: the id, the number of ids, and
the ids as a list column. Ids are dictionary-encoded (two bytes or less each before
compression) in row groups of bounded size with page indexes, so a reader can take the
metadata alone or the ids of a few documents without reading the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoharbor.llm import wordhash as wh
from geoharbor.llm.encoding import SLICE_BYTES, append_id, library_cache
from geoharbor.llm.stored import input_parts
from geoharbor.session import fresh_dir

WRITING = {
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text (null: empty), add ``end_id``, and write the ids to ``path``.

    Texts are dealt by ranges of their id before they are encoded, as text is smaller than
    ids. File and row order is ascending id order; repeated ids stay next to each other.
    Other columns are ignored; an empty table gives an empty folder of the same schema.
    """
    with open(tokenizer_path, encoding="utf8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = library_cache(tokenizer.value, spaces=False, lower=True)
        for batch in batches:
            for rows in wh.slices(batch, "text", SLICE_BYTES):
                ids, bounds = append_id(*cache.texts(rows.column("text")), end_id)
                tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(bounds)), tokens], names=[id_column, "n_tokens", "tokens"])

    own = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    dealt = own.repartitionByRange(input_parts(docs, 1), "id").sortWithinPartitions("id")
    encoded = dealt.mapInArrow(run, f"`{id_column}` {kind}, n_tokens long, tokens array<int>")
    encoded.write.mode("overwrite").options(**WRITING).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files; selecting ``n_tokens`` alone reads no ids."""
    return spark.read.parquet(path)


def token_starts(tokens: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document its ``start``: the number of ids of all documents before it in id order.

    Reads only the metadata columns. Each file is summed on its own; only one row per file
    is then ordered to find where the file starts.
    """
    own = tokens.select(id_column, "n_tokens", F.input_file_name().alias("file"))
    files = own.groupBy("file").agg(F.min(id_column).alias("least"), F.max(id_column).alias("most"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy("least", "most", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy(id_column).rowsBetween(Window.unboundedPreceding, -1)
    return own.join(files, "file").select(
        id_column, (F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"))


def check_tokens(tokens: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document ``n_tokens`` and ``ids_crc32`` of its ids as little-endian 32-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            bounds = lists.offsets.to_numpy() * 4
            raw = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(np.diff(bounds).astype(np.int64) // 4), pa.array(crc, pa.int64())],
                                             names=[id_column, "n_tokens", "ids_crc32"])

    kind = tokens.schema[id_column].dataType.simpleString()
    return tokens.select(id_column, "tokens").mapInArrow(run, f"`{id_column}` {kind}, n_tokens long, ids_crc32 long")


def store_corpus_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and describe every document from the files."""
    path = fresh_dir(spark, "llm", "tokens")
    name = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, name)
    tokens = read_tokens(spark, path)
    return token_starts(tokens).join(check_tokens(tokens), "doc_id")
