"""Workload, occupancy, stays, billing and returns against the same questions in DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck
from wardbook.plans import operations as O

CASES = [
    (O.doctor_monthly_workload, O.DOCTOR_MONTHLY_WORKLOAD_SQL),
    (O.hospital_daily_census, O.HOSPITAL_DAILY_CENSUS_SQL),
    (O.hospital_stay_outliers, O.HOSPITAL_STAY_OUTLIERS_SQL),
    (O.insurer_billing_trend, O.INSURER_BILLING_TREND_SQL),
    (O.readmission_curve, O.READMISSION_CURVE_SQL),
    (O.admission_features, O.ADMISSION_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_a_start_knows_only_stays_that_had_ended(spark):
    def day(n):
        return dt.datetime(2022, 1, 1) + dt.timedelta(days=n)

    rows = [
        (1, 7, day(0), day(20), 10),  # still open when the second begins
        (2, 7, day(10), day(9), 5),  # ends before it begins: known to later starts only
        (3, 7, day(10), None, 1),
        (4, 7, day(20), day(21), 2),  # begins the moment the first ends
        (5, 7, day(90), day(91), 3),
    ]
    schema = "admission_id bigint, patient_id bigint, date_of_admission timestamp, discharge_date timestamp, billing_amount int"
    df = spark.createDataFrame(rows + rows[:1], schema).withColumn("billing_amount", O.F.col("billing_amount").cast("decimal(12,2)"))
    got = {r[0]: tuple(r)[2:] for r in O.describe_admissions(df).collect()}
    assert got == {
        1: (0, 0, None, None, True),
        2: (1, 0, None, None, True),
        3: (1, 0, None, None, True),
        4: (3, 15, 20, 0, False),
        5: (4, 17, 1, 69, None),
    }
