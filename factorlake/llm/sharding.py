"""Put documents into numbered shards by jump consistent hashing.

The shard follows from the key and the number of shards alone, with no ring
table to keep. When one shard is appended, the only keys that move are those
that go to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# Parts that each shard's documents are numbered in, side by side.
SLOT_PARTS = 256


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key among ``shards`` (Lamping and Veach's jump hash)."""
    state = keys.astype(np.uint64)
    bucket = np.zeros(len(state), dtype=np.int64)
    live = np.arange(len(state))
    while len(live):
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[live] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump = ((bucket[live] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        live, jump = live[jump < shards], jump[jump < shards]
        bucket[live] = jump
    return bucket


def shard_of(key: F.Column, shards: int) -> F.Column:
    """The shard column of an integer or string ``key``; a null key is a key like any other."""

    def hashed(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), shards), dtype="int32")

    return F.pandas_udf(hashed, IntegerType())(F.xxhash64(key))


def shard_documents(
    documents: DataFrame, shards: int, key: str = "doc_id", order: tuple[Column, Column] | None = None
) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard) and ``slot`` to ``documents``.

    Slots run from 0 without gaps in each shard. A shard is numbered in
    ``SLOT_PARTS`` parts at once: their counts need only the key column, and
    their running total says where each part begins. Rows with the same key
    share a shard and take slots next to each other. Null keys share one shard. ``order`` gives the slots an
    order of their own instead: the number of a row's part, and its place there.
    Columns named like an added one are replaced; all others pass through.
    """
    part, place = order or (F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(SLOT_PARTS)), F.col(key))
    documents = documents.select("*", part.cast("int").alias("_part"), place.alias("_place")).drop("shard", "grown_shard", "slot")
    placed = documents.select(
        "*",
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
    )
    counts = placed.groupBy("shard", "_part").count()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    # one short row for each shard and part, whatever the number of documents
    return (
        placed.withColumn("_rank", F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_place")))
        .join(F.broadcast(starts), ["shard", "_part"])
        .withColumn("slot", F.col("_start") + F.col("_rank") - 1)
        .drop("_part", "_place", "_start", "_rank")
    )


def shard_listing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards: size in bytes, checksum of the text, shard and slot."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    sharded = shard_documents(documents, 40)  # texts are left out, so that they are not shuffled
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
