"""Column expressions used across the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so it stays inside whole-stage code generation; nothing runs in Python per row.
"""
from wardbook.functions.timecols import (
    MICROS_PER_DAY,
    floor_days_between,
    micros_between,
    utc_date,
    month_start,
    date_key,
    weekday_name,
)
from wardbook.functions.numeric import round_half_up, ratio_half_up

__all__ = [
    "MICROS_PER_DAY",
    "floor_days_between",
    "micros_between",
    "utc_date",
    "month_start",
    "date_key",
    "weekday_name",
    "round_half_up",
    "ratio_half_up",
]
