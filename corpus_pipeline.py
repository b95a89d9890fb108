"""From raw documents to sharded training data.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result to the shared folder, so a later failure repeats one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import decontamination, mixing, near_dedup, quality, sharding
from wardbook.llm.tables import read, stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality rules accept."""
    return quality.judge(docs, read(spark, folder, "labels")).where("_quality.kept").select(*docs.columns)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with one of each set of rows that are equal in id and text."""
    row = F.xxhash64("doc_id", "text")
    repeated = stored(docs.groupBy(row.alias("_row")).agg(F.count("*").alias("n")).where("n > 1").select("_row"), "repeated-rows")
    if repeated.isEmpty():
        return docs
    keyed = docs.withColumn("_row", row)
    once = keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return keyed.join(repeated, "_row", "left_anti").unionByName(once).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one of each repeated row.

    A row without an id goes by a hash of its text.
    """
    rows = without_repeats(docs).withColumn("_id", F.coalesce("doc_id", F.xxhash64("text")))
    groups = near_dedup.near_duplicates(rows.select(F.col("_id").alias("doc_id"), "text"))
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_id")).distinct()
    return rows.join(later, "_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, with an id or without."""
    rows = docs.withColumn("_text", F.xxhash64("text"))
    leaks = decontamination.contaminated(rows.select(F.col("_text").alias("doc_id"), "text"), read(spark, folder, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("_text")).distinct(), "_text", "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    A document of which the mix takes half its words comes with a chance of one half,
    decided by a hash of its id.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    copies = (
        mixing.mix(docs)
        .where("taken > 0")
        .groupBy("doc_id")
        .agg(F.max(F.floor(F.col("taken") / F.col("size") + chance)).cast("int").alias("_copies"))
        .where("_copies > 0")
        .withColumnRenamed("doc_id", "_id")
    )
    chosen = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), sharding.SHARDS))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
