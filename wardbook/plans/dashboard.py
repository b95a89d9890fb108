"""Dashboard data products.

The dashboard reads one wide frame (``star.build_wide``),
narrows it with a :class:`DashboardFilter`, and turns the filtered frame
``w`` into small result tables: headline figures, chart series, a latest-rows
list and a CSV export.  Each product names the columns it reads, and its job
joins only the tables that have them.  Only these aggregates reach a caller; row-level data
stays on the executors.  Group-bys skip NULL keys and empty sums are 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions import floor_days_between, weekday_name
from wardbook.operators.quantiles import box_stats
from wardbook.plans.common import money_sum, top_k
from wardbook.plans.star import WIDE_ADMISSIONS_SQL as _WIDE_SQL
from wardbook.plans.star import FACT_COLUMNS, WIDE_COLUMNS, build_wide, dimensions, staging_models, widen
from wardbook.sources.warehouse import read_table, read_warehouse


@dataclass
class DashboardFilter:
    """Date range (inclusive, UTC calendar dates) and five value lists.

    A ``start`` after ``end`` means no date filter.  An empty list filters
    nothing; values in one list are ORed, lists are ANDed.  Matching is exact.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    hospitals: list[str] = field(default_factory=list)
    doctors: list[str] = field(default_factory=list)
    types: list[str] = field(default_factory=list)
    insurers: list[str] = field(default_factory=list)
    conditions: list[str] = field(default_factory=list)


Product = Callable[[DataFrame], DataFrame]


def reads(*columns: str) -> Callable[[Product], Product]:
    """State which columns of the dashboard frame a product needs."""

    def mark(product: Product) -> Product:
        product.columns = columns
        return product

    return mark


def _value_lists(flt: DashboardFilter) -> list[tuple[str, list[str]]]:
    return [
        ("display_hospital", flt.hospitals),
        ("display_doctor", flt.doctors),
        ("display_type", flt.types),
        ("insurance_provider", flt.insurers),
        ("medical_condition", flt.conditions),
    ]


def apply_filter(w: DataFrame, flt: DashboardFilter | None = None, date_col: str = "date_of_admission") -> DataFrame:
    """Rows of the dashboard frame that pass ``flt``; columns unchanged."""
    if date_col not in w.columns:
        raise ValueError(
            f"the dashboard frame has no admission date column {date_col!r}; columns are {w.columns}"
        )
    flt = flt or DashboardFilter()
    cond = F.lit(True)
    # Compared as it is stored, so that Parquet can skip what is out of range.
    at = F.col(date_col)
    if not (flt.start is not None and flt.end is not None and flt.start > flt.end):
        if flt.start is not None:
            cond = cond & (at >= F.lit(flt.start).cast("timestamp"))
        if flt.end is not None:
            cond = cond & (at < F.date_add(F.lit(flt.end), 1).cast("timestamp"))
    for column, values in _value_lists(flt):
        if values:
            cond = cond & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return w.where(cond)


def dashboard_frame(
    spark: SparkSession, root: str, flt: DashboardFilter | None = None, columns: Sequence[str] = WIDE_COLUMNS
) -> DataFrame:
    """The filtered dashboard frame with ``columns``; tables that have none of them, nor of the filter's, are not read."""
    wh = read_warehouse(spark, root)
    if flt is None:
        return build_wide(wh, columns)
    filtered = ["date_of_admission", *(c for c, values in _value_lists(flt) if values)]
    return apply_filter(build_wide(wh, list(dict.fromkeys([*columns, *filtered]))), flt).select(*columns)


# --------------------------------------------------------------------------
# Picker inputs (unfiltered frame)
# --------------------------------------------------------------------------


def date_bounds_of(w: DataFrame) -> DataFrame:
    day = F.to_date("date_of_admission")
    return w.agg(F.min(day).alias("min_date"), F.max(day).alias("max_date"))


@reads("display_hospital", "display_doctor", "display_type", "insurance_provider", "medical_condition")
def filter_options_of(w: DataFrame) -> DataFrame:
    fields = [
        ("hospital", "display_hospital"),
        ("doctor", "display_doctor"),
        ("type", "display_type"),
        ("insurer", "insurance_provider"),
        ("condition", "medical_condition"),
    ]
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).alias("value")) for f, c in fields]))
    return w.select(pairs.alias("p")).select("p.field", "p.value").where(F.col("value").isNotNull()).distinct()


# --------------------------------------------------------------------------
# Products of the filtered frame w
# --------------------------------------------------------------------------


def with_length_of_stay(w: DataFrame) -> DataFrame:
    return w.withColumn("los", floor_days_between("date_of_admission", "discharge_date"))


@reads("admission_key", "tr", "date_of_admission", "discharge_date")
def length_of_stay_of(w: DataFrame) -> DataFrame:
    return with_length_of_stay(w).select("admission_key", "tr", "los")


@reads("billing_amount", "doctor_key", "hospital_key", "date_of_admission", "discharge_date")
def kpi_summary_of(w: DataFrame) -> DataFrame:
    return w.agg(
        money_sum("billing_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("doctor_key").alias("doctors"),
        F.count_distinct("hospital_key").alias("hospitals"),
        F.avg(floor_days_between("date_of_admission", "discharge_date")).alias("avg_los"),
    )


@reads("display_hospital", "billing_amount")
def top_hospitals_by_revenue_of(w: DataFrame, n: int = 15) -> DataFrame:
    per = w.groupBy("display_hospital").agg(money_sum("billing_amount").alias("billing_amount"))
    return top_k(per.where(F.col("display_hospital").isNotNull()), n, [F.desc("billing_amount"), F.asc("display_hospital")])


def _count_share(w: DataFrame, key: str) -> DataFrame:
    counts = w.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    # The share window runs over the aggregated rows only.
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))


@reads("display_type")
def admission_mix_of(w: DataFrame) -> DataFrame:
    return _count_share(w, "display_type")


@reads("gender")
def gender_split_of(w: DataFrame) -> DataFrame:
    return _count_share(w, "gender")


@reads("date_of_admission")
def admissions_by_weekday_of(w: DataFrame) -> DataFrame:
    return (
        w.where(F.col("date_of_admission").isNotNull())
        .groupBy(weekday_name("date_of_admission").alias("Day"))
        .agg(F.count(F.lit(1)).alias("Count"))
    )


@reads("display_type", "medical_condition")
def condition_hierarchy_of(w: DataFrame) -> DataFrame:
    rolled = (
        w.where(F.col("medical_condition").isNotNull() & F.col("display_type").isNotNull())
        .rollup("display_type", "medical_condition")
        .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_g"))
    )
    return rolled.where(F.col("_g") < 3).select(
        "display_type",
        "medical_condition",
        F.when(F.col("_g") == 0, F.lit("leaf")).otherwise(F.lit("type")).alias("level"),
        "count",
    )


@reads("display_doctor")
def top_doctors_by_volume_of(w: DataFrame, n: int = 10) -> DataFrame:
    per = w.where(F.col("display_doctor").isNotNull()).groupBy("display_doctor").agg(
        F.count(F.lit(1)).alias("patients")
    )
    return top_k(per, n, [F.desc("patients"), F.asc("display_doctor")])


def _value_counts(w: DataFrame, key: str, name: str) -> DataFrame:
    return w.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(name)).agg(F.count(F.lit(1)).alias("count"))


@reads("medical_condition")
def condition_counts_of(w: DataFrame) -> DataFrame:
    return _value_counts(w, "medical_condition", "condition")


@reads("blood_type")
def blood_type_counts_of(w: DataFrame) -> DataFrame:
    return _value_counts(w, "blood_type", "blood_type")


@reads("date_of_admission", "billing_amount")
def revenue_trend_of(w: DataFrame) -> DataFrame:
    return (
        w.where(F.col("date_of_admission").isNotNull())
        .groupBy(F.col("date_of_admission").alias("date"))
        .agg(money_sum("billing_amount").alias("billing_amount"))
    )


def _revenue_by(w: DataFrame, key: str) -> DataFrame:
    return w.where(F.col(key).isNotNull()).groupBy(key).agg(money_sum("billing_amount").alias("billing_amount"))


@reads("display_type", "billing_amount")
def revenue_by_type_of(w: DataFrame) -> DataFrame:
    return _revenue_by(w, "display_type")


@reads("insurance_provider", "billing_amount")
def revenue_by_insurer_of(w: DataFrame) -> DataFrame:
    return _revenue_by(w, "insurance_provider")


@reads("display_type", "billing_amount")
def billing_box_stats_of(w: DataFrame) -> DataFrame:
    """Box-plot statistics of bills per display_type, computed exactly.

    Quartiles interpolate at (n-1)p.  Whiskers are the most extreme bills
    within 1.5 IQR of the box; outliers are the bills beyond the whiskers.
    """
    bills = w.select("display_type", "billing_amount").where(
        F.col("display_type").isNotNull() & F.col("billing_amount").isNotNull()
    )
    return box_stats(bills, "display_type", "billing_amount")


def histogram_width(lo: F.Column, hi: F.Column, bins: int = 20) -> F.Column:
    """Smallest 1, 2 or 5 x 10^k that is at least (hi - lo) / bins, and at least 1."""
    raw = (hi - lo).cast("double") / F.lit(float(bins))
    k = F.floor(F.log10(F.greatest(raw, F.lit(1.0))))
    cands = []
    for shift in (-1, 0, 1):
        p = F.pow(F.lit(10.0), k + F.lit(shift))
        for m in (1.0, 2.0, 5.0):
            c = p * F.lit(m)
            cands.append(F.when(c >= raw, c))
    return F.greatest(F.lit(1.0), F.least(*cands))


@reads("age")
def age_histogram_of(w: DataFrame, bins: int = 20) -> DataFrame:
    ages = w.select("age").where(F.col("age").isNotNull())
    width = ages.agg(histogram_width(F.min("age"), F.max("age"), bins).alias("width")).where(
        F.col("width").isNotNull()
    )
    # ``width`` is a single row, so the cross join is a broadcast of one row.
    binned = ages.crossJoin(F.broadcast(width)).select(
        (F.floor(F.col("age") / F.col("width")) * F.col("width")).alias("bin_start"), "width"
    )
    return binned.groupBy("bin_start", "width").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("bin_start").cast("double").alias("bin_start"),
        (F.col("bin_start") + F.col("width")).cast("double").alias("bin_end"),
        "count",
    )


def _latest_first() -> list[Column]:
    return [F.desc_nulls_last("date_of_admission"), F.asc("admission_key"), F.asc_nulls_first("tr")]


def latest_admissions_of(w: DataFrame, n: int = 500) -> DataFrame:
    return top_k(w.select(*WIDE_COLUMNS), n, _latest_first())


@reads("display_hospital", "insurance_provider", "display_type", "billing_amount")
def revenue_cube_of(w: DataFrame) -> DataFrame:
    """Admissions and revenue for all 8 subsets of hospital, insurer and type."""
    return (
        w.cube("display_hospital", "insurance_provider", "display_type")
        .agg(
            F.count(F.lit(1)).alias("admissions"),
            money_sum("billing_amount").alias("revenue"),
            F.grouping("display_hospital").alias("_gh"),
            F.grouping("insurance_provider").alias("_gi"),
            F.grouping("display_type").alias("_gt"),
        )
        .select(
            "display_hospital",
            "insurance_provider",
            "display_type",
            (F.col("_gh") == 1).alias("all_hospitals"),
            (F.col("_gi") == 1).alias("all_insurers"),
            (F.col("_gt") == 1).alias("all_types"),
            "admissions",
            "revenue",
        )
    )


def export_frame_of(w: DataFrame) -> DataFrame:
    """The filtered rows with ``los`` and ``Day`` as exported to CSV."""
    return with_length_of_stay(w.select(*WIDE_COLUMNS)).withColumn("Day", weekday_name("date_of_admission"))


# Every product of one dashboard refresh, by name.
PRODUCTS = {
    "kpi_summary": kpi_summary_of,
    "top_hospitals_by_revenue": top_hospitals_by_revenue_of,
    "admission_mix": admission_mix_of,
    "admissions_by_weekday": admissions_by_weekday_of,
    "condition_hierarchy": condition_hierarchy_of,
    "top_doctors_by_volume": top_doctors_by_volume_of,
    "condition_counts": condition_counts_of,
    "revenue_trend": revenue_trend_of,
    "revenue_by_type": revenue_by_type_of,
    "revenue_by_insurer": revenue_by_insurer_of,
    "billing_box_stats": billing_box_stats_of,
    "age_histogram": age_histogram_of,
    "gender_split": gender_split_of,
    "blood_type_counts": blood_type_counts_of,
    "latest_admissions": latest_admissions_of,
}


# --------------------------------------------------------------------------
# Job functions (spark, warehouse_root), all without a filter by default
# --------------------------------------------------------------------------


def _job(product):
    def job(spark: SparkSession, root: str, flt: DashboardFilter | None = None) -> DataFrame:
        return product(dashboard_frame(spark, root, flt, product.columns))

    job.__name__ = product.__name__.removesuffix("_of")
    job.__doc__ = f"{job.__name__} of the dashboard frame, filtered by ``flt`` (default: no filter)."
    return job


def dashboard_filter(spark: SparkSession, root: str, flt: DashboardFilter | None = None) -> DataFrame:
    """The dashboard frame narrowed by a date range and value lists."""
    return dashboard_frame(spark, root, flt)


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest admission dates.  The dashboard frame keeps every admission, so these alone are read."""
    return date_bounds_of(read_table(spark, root, "wh_admission"))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL choices for each of the five filter lists."""
    return filter_options_of(dashboard_frame(spark, root, columns=filter_options_of.columns))


def dashboard_revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Admissions and revenue for every hospital/insurer/type combination and subtotal."""
    return revenue_cube_of(dashboard_frame(spark, root, columns=revenue_cube_of.columns))


length_of_stay = _job(length_of_stay_of)
kpi_summary = _job(kpi_summary_of)
top_hospitals_by_revenue = _job(top_hospitals_by_revenue_of)
admission_mix = _job(admission_mix_of)
admissions_by_weekday = _job(admissions_by_weekday_of)
condition_hierarchy = _job(condition_hierarchy_of)
top_doctors_by_volume = _job(top_doctors_by_volume_of)
condition_counts = _job(condition_counts_of)
revenue_trend = _job(revenue_trend_of)
revenue_by_type = _job(revenue_by_type_of)
revenue_by_insurer = _job(revenue_by_insurer_of)
billing_box_stats = _job(billing_box_stats_of)
age_histogram = _job(age_histogram_of)
gender_split = _job(gender_split_of)
blood_type_counts = _job(blood_type_counts_of)


def latest_admissions(spark: SparkSession, root: str, flt: DashboardFilter | None = None, n: int = 500) -> DataFrame:
    """The ``n`` most recent rows of the dashboard frame.

    They are found among the facts first.  As they are few, they pass through the
    driver, and each dimension is cut down to their keys before it is joined.
    """
    latest = top_k(dashboard_frame(spark, root, flt, FACT_COLUMNS), n, _latest_first())
    rows = spark.createDataFrame(latest.toArrow(), latest.schema)
    dims = dimensions(staging_models(read_warehouse(spark, root)))
    found = {}
    for name, dim in dims.items():
        key = dim.columns[0]
        found[name] = dim.join(F.broadcast(rows.select(key)), key, "left_semi")
    return widen(rows, found).orderBy(*_latest_first())


def dashboard_refresh(
    spark: SparkSession, root: str, flt: DashboardFilter | None = None, export_path: str | None = None
) -> DataFrame:
    """Recompute every dashboard product for one filter, plus the CSV export.

    The wide frame is persisted once and the filtered frame feeds all
    products.  Returns one row per product with its row count; the export is
    written as CSV to ``export_path`` (default: a fresh folder under the
    shared checkpoint folder) and counted as product ``csv_export``.
    """
    from wardbook.session import scratch_path
    from wardbook.sources.export import read_export_csv, write_export_csv

    w = dashboard_frame(spark, root, flt).persist()
    path = export_path or scratch_path(spark, "dashboard-export")
    write_export_csv(export_frame_of(w), path)
    parts = [
        product(w).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("product"), "rows")
        for name, product in PRODUCTS.items()
    ]
    exported = read_export_csv(spark, path).agg(F.count(F.lit(1)).alias("rows"))
    parts.append(exported.select(F.lit("csv_export").alias("product"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counts = out.collect()  # one row per product
    w.unpersist()
    return spark.createDataFrame(counts, out.schema)


def csv_export(
    spark: SparkSession, root: str, flt: DashboardFilter | None = None, path: str | None = None
) -> DataFrame:
    """Write the filtered rows with ``los`` and ``Day`` as headered UTF-8 CSV; read them back."""
    from wardbook.session import scratch_path
    from wardbook.sources.export import read_export_csv, write_export_csv

    out = path or scratch_path(spark, "csv-export")
    write_export_csv(export_frame_of(dashboard_frame(spark, root, flt)), out)
    return read_export_csv(spark, out)


# --------------------------------------------------------------------------
# DuckDB SQL for the unfiltered products, over the wide frame ``w``, used by the tests
# --------------------------------------------------------------------------

_W = "WITH w AS (" + _WIDE_SQL + ")\n"

DATE_BOUNDS_SQL = _W + """
SELECT CAST(min(timezone('UTC', date_of_admission)) AS DATE) AS min_date,
       CAST(max(timezone('UTC', date_of_admission)) AS DATE) AS max_date FROM w
"""

FILTER_OPTIONS_SQL = _W + """
SELECT DISTINCT field, value FROM (
  SELECT 'hospital' AS field, display_hospital AS value FROM w
  UNION ALL SELECT 'doctor', display_doctor FROM w
  UNION ALL SELECT 'type', display_type FROM w
  UNION ALL SELECT 'insurer', insurance_provider FROM w
  UNION ALL SELECT 'condition', medical_condition FROM w) WHERE value IS NOT NULL
"""

_LOS = "CAST(floor((epoch_us(discharge_date) - epoch_us(date_of_admission)) / 86400000000.0) AS INTEGER)"

LENGTH_OF_STAY_SQL = _W + f"SELECT admission_key, tr, {_LOS} AS los FROM w"

KPI_SUMMARY_SQL = _W + f"""
SELECT CAST(coalesce(sum(billing_amount), 0) AS DECIMAL(22,2)) AS total_revenue, count(*) AS admissions,
       count(DISTINCT doctor_key) AS doctors, count(DISTINCT hospital_key) AS hospitals,
       avg({_LOS}) AS avg_los FROM w
"""

TOP_HOSPITALS_BY_REVENUE_SQL = _W + """
SELECT display_hospital, CAST(coalesce(sum(billing_amount), 0) AS DECIMAL(22,2)) AS billing_amount
FROM w WHERE display_hospital IS NOT NULL GROUP BY display_hospital
ORDER BY billing_amount DESC, display_hospital LIMIT 15
"""

ADMISSION_MIX_SQL = _W + """
SELECT display_type, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM w WHERE display_type IS NOT NULL GROUP BY display_type
"""

ADMISSIONS_BY_WEEKDAY_SQL = _W + """
SELECT dayname(timezone('UTC', date_of_admission)) AS Day, count(*) AS Count
FROM w WHERE date_of_admission IS NOT NULL GROUP BY 1
"""

CONDITION_HIERARCHY_SQL = _W + """
SELECT display_type, medical_condition, 'leaf' AS level, count(*) AS count
FROM w WHERE medical_condition IS NOT NULL GROUP BY display_type, medical_condition
UNION ALL
SELECT display_type, NULL, 'type', count(*)
FROM w WHERE medical_condition IS NOT NULL GROUP BY display_type
"""

TOP_DOCTORS_BY_VOLUME_SQL = _W + """
SELECT display_doctor, count(*) AS patients FROM w WHERE display_doctor IS NOT NULL
GROUP BY display_doctor ORDER BY patients DESC, display_doctor LIMIT 10
"""

CONDITION_COUNTS_SQL = _W + """
SELECT medical_condition AS condition, count(*) AS count FROM w
WHERE medical_condition IS NOT NULL GROUP BY 1
"""

REVENUE_TREND_SQL = _W + """
SELECT date_of_admission AS date, CAST(coalesce(sum(billing_amount), 0) AS DECIMAL(22,2)) AS billing_amount
FROM w WHERE date_of_admission IS NOT NULL GROUP BY 1
"""

REVENUE_BY_TYPE_SQL = _W + """
SELECT display_type, CAST(coalesce(sum(billing_amount), 0) AS DECIMAL(22,2)) AS billing_amount
FROM w WHERE display_type IS NOT NULL GROUP BY 1
"""

REVENUE_BY_INSURER_SQL = _W + """
SELECT insurance_provider, CAST(coalesce(sum(billing_amount), 0) AS DECIMAL(22,2)) AS billing_amount
FROM w WHERE insurance_provider IS NOT NULL GROUP BY 1
"""

BILLING_BOX_STATS_SQL = _W + """,
b AS (SELECT display_type, CAST(billing_amount AS DOUBLE) AS v FROM w
      WHERE display_type IS NOT NULL AND billing_amount IS NOT NULL),
q AS (SELECT display_type, min(v) AS mn, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3, max(v) AS mx FROM b GROUP BY 1),
wh AS (SELECT q.display_type,
              min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lw,
              max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS uw
       FROM b JOIN q USING (display_type) GROUP BY 1)
SELECT q.display_type, mn AS min, q1, median, q3, mx AS max, lw AS lower_whisker, uw AS upper_whisker,
       (SELECT count(*) FROM b WHERE b.display_type = q.display_type AND (b.v < lw OR b.v > uw)) AS outliers
FROM q JOIN wh USING (display_type)
"""

AGE_HISTOGRAM_SQL = _W + """,
a AS (SELECT age FROM w WHERE age IS NOT NULL),
r AS (SELECT (max(age) - min(age)) / 20.0 AS raw FROM a),
c AS (SELECT min(m * pow(10, k)) AS width FROM r,
        (SELECT unnest([1.0, 2.0, 5.0]) AS m), (SELECT unnest(range(0, 12)) AS k)
      WHERE m * pow(10, k) >= raw)
SELECT floor(age / width) * width AS bin_start, floor(age / width) * width + width AS bin_end, count(*) AS count
FROM a, c WHERE width IS NOT NULL GROUP BY 1, 2
"""

GENDER_SPLIT_SQL = _W + """
SELECT gender, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM w WHERE gender IS NOT NULL GROUP BY gender
"""

BLOOD_TYPE_COUNTS_SQL = _W + """
SELECT blood_type, count(*) AS count FROM w WHERE blood_type IS NOT NULL GROUP BY 1
"""

LATEST_ADMISSIONS_SQL = _W + """
SELECT * FROM w ORDER BY date_of_admission DESC NULLS LAST, admission_key, tr NULLS FIRST LIMIT 500
"""

DASHBOARD_REVENUE_CUBE_SQL = _W + """
SELECT display_hospital, insurance_provider, display_type,
       grouping(display_hospital) = 1 AS all_hospitals, grouping(insurance_provider) = 1 AS all_insurers,
       grouping(display_type) = 1 AS all_types, count(*) AS admissions,
       CAST(coalesce(sum(billing_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM w GROUP BY CUBE (display_hospital, insurance_provider, display_type)
"""
