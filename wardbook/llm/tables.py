"""Reading and writing the tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.numbering import number_rows
from wardbook.session import stored


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_copy(docs: DataFrame) -> DataFrame:
    """``docs`` with ``copy``, which tells apart rows that share a doc_id or have none.

    It is 0 where no other row has the id.  Other rows are numbered from 1, those
    equal in id and text alike.
    """
    row = F.xxhash64("doc_id", "text")
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL")
    shared = stored(shared.select(F.col("doc_id").alias("_shared")), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("copy", F.lit(0).cast("bigint"))
    rows = docs.select("doc_id", row.alias("_row")).join(shared, F.col("doc_id").eqNullSafe(F.col("_shared")), "left_semi")
    places = rows.select("_row", F.shiftrightunsigned("_row", 1).alias("place")).distinct()
    numbers = stored(number_rows(places, ["place"], "copy", chunk_rows=1 << 53).drop("place"), "copies")
    return (
        docs.withColumn("_row", row)
        .join(numbers, "_row", "left")
        .select(*docs.columns, F.coalesce("copy", F.lit(0)).alias("copy"))
    )
