"""Small building blocks shared by the query plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_admissions(admission: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Admissions with repeated loads removed: one row per ``admission_id``.

    Rows sharing an ``admission_id`` are whole-row copies, so a ``distinct``
    over the projected columns is exact.  Unlike ``dropDuplicates`` on the id
    (a sort-based aggregate of ``first`` values), it is a hash aggregate with
    map-side combining, and only ``cols`` (plus the id) are shuffled.
    """
    keep = ["admission_id"] + [c for c in (cols or admission.columns) if c != "admission_id"]
    return admission.select(*keep).distinct()


def money_sum(c: str | Column) -> Column:
    """Sum of a decimal(12,2) column as decimal(22,2); 0 (not NULL) when empty."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; Spark plans this as TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)
