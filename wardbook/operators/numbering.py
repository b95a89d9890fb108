"""Dense numbering 1..N in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead rows are cut into ordered chunks (a chunk is a prefix of the order
key plus a bounded slice of a position column), each chunk is counted, a
running sum over the small table of chunk counts gives each chunk's offset,
and ``row_number()`` runs inside each chunk.  The result equals a global
``row_number()`` over the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A task holds a whole chunk, so this bounds its memory.
DEFAULT_CHUNK_ROWS = 250_000


def number_rows(
    df: DataFrame,
    order_cols: list[str],
    id_col: str,
    partition_cols: list[str] | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``id_col`` = 1..N per ``partition_cols`` group, by ``order_cols``.

    ``order_cols[-1]`` must be a non-negative integer position (for example a
    line number); it is cut into slices of ``chunk_rows`` values so that no
    chunk grows with the data, however many rows share the leading keys.
    Rows that tie on every order column get consecutive ids in any order.
    """
    parts = list(partition_cols or [])
    lead, pos = order_cols[:-1], order_cols[-1]
    chunk_keys = parts + lead + ["_chunk"]
    chunked = df.withColumn("_chunk", F.floor(F.col(pos) / F.lit(chunk_rows)).cast("bigint"))
    counts = chunked.groupBy(*chunk_keys).agg(F.count(F.lit(1)).alias("_n"))
    offset_w = Window.orderBy(*(lead + ["_chunk"])).rowsBetween(Window.unboundedPreceding, -1)
    if parts:
        offset_w = Window.partitionBy(*parts).orderBy(*(lead + ["_chunk"])).rowsBetween(
            Window.unboundedPreceding, -1
        )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(offset_w), F.lit(0))).drop("_n")
    in_chunk = Window.partitionBy(*chunk_keys).orderBy(*order_cols)
    return (
        chunked.join(offsets, chunk_keys, "inner")
        .withColumn(id_col, (F.col("_offset") + F.row_number().over(in_chunk)).cast("bigint"))
        .drop("_chunk", "_offset")
    )
