"""Ordered scans per group: the previous row, episodes and running counts.

All of them order a group's rows by (time, id) in one window, so the input is
shuffled and sorted once, however many of them a query uses, and not shuffled
at all when it is stored clustered by the group.  They suit groups like a
patient's admissions.  A group's rows are scanned by one task, which spills to
disk what does not fit in memory.

All operators assume that rows sharing an ``id`` are copies: identical in the
group, time and every other column.  Copies end up next to each other in the
(time, id) order and are kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardbook.functions.timecols import MICROS_PER_DAY


def _in_order(group: str, ts: str, id_col: str) -> WindowSpec:
    return Window.partitionBy(group).orderBy(ts, id_col)


def with_previous(df: DataFrame, group: str, ts: str, id_col: str) -> DataFrame:
    """Keep one row per ``id_col`` and add ``prev_id`` and ``prev_ts``.

    The previous row is the one immediately before in the group's order by
    (``ts``, ``id_col``).  Both columns are NULL for a group's first row.
    """
    order = _in_order(group, ts, id_col)
    scanned = df.select("*", F.lag(id_col).over(order).alias("prev_id"), F.lag(ts).over(order).alias("prev_ts"))
    # A copy directly follows its original; the first one stays.
    return scanned.where(F.col("prev_id").isNull() | (F.col("prev_id") != F.col(id_col)))


def within_gap(prev_ts: str, ts: str, max_days: int) -> Column:
    """True when ``ts`` is at most ``max_days`` x 24 hours after ``prev_ts``."""
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(prev_ts))
    return F.coalesce(gap <= F.lit(max_days * MICROS_PER_DAY), F.lit(False))


def with_episode(df: DataFrame, group: str, ts: str, id_col: str, max_gap_days: int) -> DataFrame:
    """Group each ``group``'s rows into episodes and add ``episode_id``.

    A row starts an episode when it has no previous row or the previous row is
    more than ``max_gap_days`` x 24 hours earlier; otherwise it continues the
    previous row's episode.  ``episode_id`` is the ``id_col`` of the episode's
    first row.  Also adds ``prev_id``, ``prev_ts`` and ``is_start``.
    """
    so_far = _in_order(group, ts, id_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        with_previous(df, group, ts, id_col)
        .withColumn("is_start", ~within_gap("prev_ts", ts, max_gap_days))
        .withColumn("episode_id", F.last(F.when(F.col("is_start"), F.col(id_col)), ignorenulls=True).over(so_far))
    )


def with_running_count(df: DataFrame, group: str, ts: str, id_col: str, out: str = "prior_rows") -> DataFrame:
    """Add ``out``: how many of the group's rows come before each row in (ts, id) order.

    ``df`` must hold no copies, as :func:`with_previous` leaves it.
    """
    return df.withColumn(out, (F.row_number().over(_in_order(group, ts, id_col)) - 1).cast("bigint"))
