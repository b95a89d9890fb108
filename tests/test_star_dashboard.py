"""Star schema and dashboard products against the same questions in DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck
from wardbook.plans import dashboard as D
from wardbook.plans import star as S

CASES = [
    (S.star_build, S.STAR_BUILD_SQL),
    (S.wide_admissions, S.WIDE_ADMISSIONS_SQL),
    (S.fact_admissions_extended, S.FACT_ADMISSIONS_EXTENDED_SQL),
    (S.dim_date, S.DIM_DATE_SQL),
    (S.patient_age_group, S.PATIENT_AGE_GROUP_SQL),
    (D.date_bounds, D.DATE_BOUNDS_SQL),
    (D.filter_options, D.FILTER_OPTIONS_SQL),
    (D.length_of_stay, D.LENGTH_OF_STAY_SQL),
    (D.kpi_summary, D.KPI_SUMMARY_SQL),
    (D.top_hospitals_by_revenue, D.TOP_HOSPITALS_BY_REVENUE_SQL),
    (D.admission_mix, D.ADMISSION_MIX_SQL),
    (D.admissions_by_weekday, D.ADMISSIONS_BY_WEEKDAY_SQL),
    (D.condition_hierarchy, D.CONDITION_HIERARCHY_SQL),
    (D.top_doctors_by_volume, D.TOP_DOCTORS_BY_VOLUME_SQL),
    (D.condition_counts, D.CONDITION_COUNTS_SQL),
    (D.revenue_trend, D.REVENUE_TREND_SQL),
    (D.revenue_by_type, D.REVENUE_BY_TYPE_SQL),
    (D.revenue_by_insurer, D.REVENUE_BY_INSURER_SQL),
    (D.billing_box_stats, D.BILLING_BOX_STATS_SQL),
    (D.age_histogram, D.AGE_HISTOGRAM_SQL),
    (D.gender_split, D.GENDER_SPLIT_SQL),
    (D.blood_type_counts, D.BLOOD_TYPE_COUNTS_SQL),
    (D.latest_admissions, D.LATEST_ADMISSIONS_SQL),
    (D.dashboard_revenue_cube, D.DASHBOARD_REVENUE_CUBE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_filter_semantics(spark):
    root = data_dir("odd")
    w = S.wide_admissions(spark, root)
    hosp = w.where(F.col("display_hospital").isNotNull()).select("display_hospital").first()[0]
    flt = D.DashboardFilter(start=dt.date(2020, 1, 1), end=dt.date(2020, 12, 31), hospitals=[hosp], types=["Emergency"])
    got = D.dashboard_filter(spark, root, flt)
    day = F.to_date("date_of_admission")
    want = w.where(
        (day >= F.lit("2020-01-01")) & (day <= F.lit("2020-12-31")) & (F.col("display_hospital") == hosp)
        & (F.col("display_type") == "Emergency")
    )
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    # An inverted range means no date filter at all.
    inverted = D.DashboardFilter(start=dt.date(2024, 1, 1), end=dt.date(2019, 1, 1))
    assert D.dashboard_filter(spark, root, inverted).count() == w.count()
    # A filter that matches nothing still gives well-formed products.
    none = D.DashboardFilter(conditions=["no such condition"])
    kpi = D.kpi_summary(spark, root, none).collect()[0]
    assert kpi["admissions"] == 0 and float(kpi["total_revenue"]) == 0.0 and kpi["avg_los"] is None
    assert D.age_histogram(spark, root, none).count() == 0
    assert D.billing_box_stats(spark, root, none).count() == 0


def test_missing_date_column_is_a_clear_error(spark):
    w = S.wide_admissions(spark, data_dir("sf0.001")).drop("date_of_admission")
    with pytest.raises(ValueError, match="admission date"):
        D.apply_filter(w)


def test_revenue_laws(spark):
    root = data_dir("odd")
    total = D.kpi_summary(spark, root).collect()[0]["total_revenue"]
    by_type = D.revenue_by_type(spark, root).agg(F.sum("billing_amount")).collect()[0][0]
    assert by_type == total
    cube = D.dashboard_revenue_cube(spark, root).where("all_hospitals and all_insurers and all_types").collect()
    assert len(cube) == 1 and cube[0]["revenue"] == total


def test_csv_export_round_trip(spark, tmp_out):
    root = data_dir("odd")
    back = D.csv_export(spark, root, path=tmp_out + "/export")
    want = D.export_frame_of(D.dashboard_frame(spark, root))
    assert back.schema.simpleString() == want.schema.simpleString()
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_dashboard_refresh_counts_every_product(spark, tmp_out):
    rows = {r["product"]: r["rows"] for r in D.dashboard_refresh(spark, data_dir("sf0.001"), export_path=tmp_out + "/e").collect()}
    assert set(rows) == set(D.PRODUCTS) | {"csv_export"}
    assert rows["kpi_summary"] == 1 and rows["latest_admissions"] == 500
