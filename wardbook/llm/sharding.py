"""Sharding by jump consistent hashing.

A document's id and the number of shards decide its shard, with no table of
shards.  With one more shard, only the documents that the new shard takes move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.tables import read

SHARDS = 16
#: Slots are numbered within slices of a shard, so that no task needs a whole shard.
SLICES = 1024


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key.

    A key's jumps are the shard counts at which it would move; its shard is the
    last of them below ``shards``.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        after = np.floor((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        stays = after < shards
        moving = moving[stays]
        shard[moving] = after[stays]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; null keys share one."""

    def apply(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump(hashed.to_numpy(np.int64), shards))

    apply.__annotations__ = {"hashed": pd.Series, "return": pd.Series}
    return F.pandas_udf(apply, "int")(F.xxhash64(key))


def assign(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place documents: doc_id, size, text_crc32, shard, slot and the shard if there were one more.

    The size is the text's bytes plus 1.  Slots count from 0 in each shard without
    gaps.  A null text has size 1 and the checksum of an empty one.  Rows that
    share an id share a shard and have slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", F.lit("slice")), F.lit(SLICES)).alias("slice"),
    )
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "slice")
        .agg(F.count("*").alias("n"))
        .select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.join(offsets, ["shard", "slice"])
        .withColumn("slot", (F.col("offset") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("slice", "offset")
    )


def shards_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards."""
    return assign(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
