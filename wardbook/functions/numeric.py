"""Exact rounding helpers.

Spark's decimal ``avg`` rounds to 6 places before any later rounding, which
can turn a true 1.00499975 into 1.01.  These helpers divide exact decimals
once, at a scale far finer than any half-unit boundary can be approached, and
round half up (away from zero) before handing back a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half up to ``places``, as double.

    ``total`` is a decimal(22,2) money sum and ``count`` an integer count.
    decimal(22,2) / decimal(20,0) is computed at scale 18; a quotient of a cent
    amount and a count below 10^15 is never closer than that to a half cent.
    """
    q = total.cast("decimal(22,2)") / count.cast("decimal(20,0)")
    return F.round(q, places).cast("double")


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 100, places: int = 2) -> Column:
    """``scale * numerator / denominator`` for integer counts, half up, as double.

    decimal(22,0) / decimal(20,0) is computed at scale 16, exact enough for
    counts below 10^13.
    """
    n = (numerator.cast("decimal(20,0)") * F.lit(scale)).cast("decimal(22,0)")
    q = n / denominator.cast("decimal(20,0)")
    return F.round(q, places).cast("double")
