"""Warehouse analytics against the same questions in DuckDB SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck
from wardbook.plans import analytics as A

CASES = [
    (A.readmissions_30d, A.READMISSIONS_30D_SQL),
    (A.hospital_revenue_rank, A.HOSPITAL_REVENUE_RANK_SQL),
    (A.test_results_by_condition, A.TEST_RESULTS_BY_CONDITION_SQL),
    (A.insurers_above_average, A.INSURERS_ABOVE_AVERAGE_SQL),
    (A.top_condition_hospital_billing, A.TOP_CONDITION_HOSPITAL_BILLING_SQL),
    (A.monthly_hospital_billing, A.MONTHLY_HOSPITAL_BILLING_SQL),
    (A.length_of_stay_trend, A.LENGTH_OF_STAY_TREND_SQL),
    (A.patients_by_condition, A.PATIENTS_BY_CONDITION_SQL),
    (A.insurance_usage, A.INSURANCE_USAGE_SQL),
    (A.monthly_readmission_rate, A.MONTHLY_READMISSION_RATE_SQL),
    (A.readmission_rate_by_condition, A.READMISSION_RATE_BY_CONDITION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def _brute_previous(rows):
    """Previous distinct row per group by (ts, id), computed in plain Python."""
    by_group = {}
    for g, t, i in set(rows):
        by_group.setdefault(g, []).append((t, i))
    out = {}
    for g, items in by_group.items():
        items.sort()
        for k, (t, i) in enumerate(items):
            out[i] = items[k - 1] if k else None
    return out


def test_previous_row_matches_brute_force(spark):
    """Copies, a large group and ties on time all resolve exactly."""
    import datetime as dt

    from wardbook.operators.sequence import with_previous

    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(1, 400):
        g = i % 3 if i % 5 else 0  # group 0 is hot
        t = base + dt.timedelta(days=(i * 7) % 300, hours=i % 5)
        rows.append((g, t, i))
    # Copies and a tie on time.
    rows += [rows[10], rows[10], rows[57], (0, rows[3][1], 1000)]
    df = spark.createDataFrame(rows, "g bigint, t timestamp, i bigint")
    previous = with_previous(df, "g", "t", "i")
    got = {r["i"]: (None if r["prev_id"] is None else (r["prev_ts"], r["prev_id"])) for r in previous.collect()}
    assert got == _brute_previous(rows)
    assert previous.count() == len(got)


def test_readmissions_shuffle_admissions_once(spark, capsys):
    A.flag_readmissions(spark.read.parquet(data_dir("sf0.01") + "/wh_admission.parquet")).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_running_count_matches_brute_force(spark):
    import datetime as dt

    from wardbook.operators.sequence import with_previous, with_running_count

    base = dt.datetime(2021, 1, 1)
    rows = [(i % 4 if i % 3 else 0, base + dt.timedelta(days=(i * 11) % 500), i) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "g bigint, t timestamp, i bigint")
    got = {r["i"]: r["prior_rows"] for r in with_running_count(with_previous(df, "g", "t", "i"), "g", "t", "i").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for k, (_t, i) in enumerate(sorted((t, i) for gg, t, i in rows if gg == g)):
            want[i] = k
    assert got == want
