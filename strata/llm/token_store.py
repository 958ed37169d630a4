"""Token ids of a corpus in Parquet files made for selective reading.

Documents lie in ascending id order.  Token ids are dictionary-encoded, since
a vocabulary has few distinct ids next to the tokens of a row group; the
ascending number columns are delta-encoded.  Row groups and pages are small
and carry indexes, so a reader fetches only the documents and columns it asks
for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text_arrays import blocks, utf8
from strata.llm.word_tokens import worker_encoder

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
# Text of one output file.
FILE_TEXT_BYTES = 64 << 20


def write_token_files(
    documents: DataFrame, path: str, vocabulary: bytes, end_id: int, id_col: str = "doc_id", text_col: str = "text", files: int | None = None
) -> None:
    """Encode every text and write ``doc_id``, ``shard``, ``n_tokens`` and ``tokens`` to a new folder.

    ``vocabulary`` is the content of a tokenizer's JSON file.  Each document
    ends with ``end_id``; a null text is empty.  Files are numbered by
    ``shard`` in ascending id order; rows that repeat an id stay side by side.
    ``files`` defaults to the session's number of shuffle partitions.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            text = batch.column("text")
            for a, b in blocks(utf8(text)[1], 4 << 20):
                ids = encoder.encode(text.slice(a, b - a), end_id)
                lengths = np.diff(ids.offsets.to_numpy()).astype(np.int64)
                yield pa.record_batch([batch.column("doc_id").slice(a, b - a), pa.array(lengths), ids], names=["doc_id", "n_tokens", "tokens"])

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange(files, "doc_id") if files else texts.repartitionByRange("doc_id")
    encoded = ordered.sortWithinPartitions("doc_id").mapInArrow(encode, "doc_id long, n_tokens long, tokens array<int>")
    (
        encoded.select("doc_id", F.spark_partition_id().alias("shard"), "n_tokens", "tokens")
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The token files of a folder; select columns or filter on ``doc_id`` to read less."""
    return spark.read.schema("doc_id long, shard int, n_tokens long, tokens array<int>").parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the corpus's token sequence, read from its token files.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (unsigned CRC-32 of its ids as
    little-endian unsigned 32-bit integers).
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            offsets = tokens.offsets.to_numpy()
            data = tokens.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            columns = [batch.column("doc_id"), batch.column("shard"), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())]
            yield pa.record_batch(columns, names=["doc_id", "shard", "n_tokens", "ids_crc32"])

    read = read_tokens(spark, path).select("doc_id", "shard", "tokens").mapInArrow(checksums, "doc_id long, shard int, n_tokens long, ids_crc32 long")
    # One row per file is summed up in order; documents are summed within their file.
    shards = read_tokens(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before.alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = read.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(F.broadcast(shards), "shard")
    return placed.select("doc_id", (F.col("shard_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
