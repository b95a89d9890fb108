"""Relational databases over JDBC.

Appends go through Spark's JDBC writer in batches from every task; reads are
split over several connections by ranges of a numeric column, so no single
connection pulls the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Append the rows of ``df`` to ``table``; the table is created if absent."""
    (
        df.write.mode("append")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``column`` between ``lower`` and ``upper``.

    The bounds only shape the ranges; rows outside them are still read by the
    first and last partitions.
    """
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
