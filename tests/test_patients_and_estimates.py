"""Episodes, patient history, identity resolution and estimates."""

from __future__ import annotations

import math

import duckdb
import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck
from wardbook.plans import analytics as A
from wardbook.plans.patients import patient_identity_resolution, resolve_identities


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(A.readmission_episodes, A.READMISSION_EPISODES_SQL), (A.patient_history_summary, A.PATIENT_HISTORY_SUMMARY_SQL)],
    ids=["readmission_episodes", "patient_history_summary"],
)
def test_matches_duckdb_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def _brute_identities(rows):
    """Union-find over every pair of rows in plain Python."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    key = [(r[0], " ".join(r[1].casefold().split()), r[3], r[4], r[2]) for r in rows]
    for i in range(len(key)):
        for j in range(i + 1, len(key)):
            a, b = key[i], key[j]
            if a[1:4] == b[1:4] and abs(a[4] - b[4]) <= 1:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for pid, *_ in key:
        groups.setdefault(find(pid), []).append(pid)
    return {pid: (min(g), len(g)) for g in groups.values() for pid in g}


def test_identity_resolution_matches_union_find(spark):
    root = data_dir("sf0.001")
    rows = [tuple(r) for r in duck(root).execute("SELECT patient_id, name, age, gender, blood_type FROM wh_patient").fetchall()]
    got = {r[0]: (r[1], r[2]) for r in patient_identity_resolution(spark, root).collect()}
    assert got == _brute_identities(rows)


def test_identity_resolution_chains_and_folds(spark):
    # Made-up patients for the test: case, spacing, a sharp s and a chain of birthdays.
    rows = [
        (1, "Anna Groß", 40, "Female", "A+"),
        (2, "ANNA  GROSS", 41, "Female", "A+"),
        (3, "anna gross ", 42, "Female", "A+"),
        (4, "Anna Gross", 44, "Female", "A+"),
        (5, "Anna Gross", 41, "Female", "B+"),
        (6, "Anna Gross", 40, "Male", "A+"),
    ]
    df = spark.createDataFrame(rows, "patient_id bigint, name string, age int, gender string, blood_type string")
    got = {r[0]: (r[1], r[2]) for r in resolve_identities(df).collect()}
    assert got == _brute_identities(rows)
    assert got[3] == (1, 3) and got[4] == (4, 1)


def test_estimates_are_within_their_bounds(spark):
    root = data_dir("sf0.01")
    con = duck(root)
    exact = dict(con.execute(
        "SELECT h.hospital_name, count(DISTINCT a.patient_id) FROM wh_admission a "
        "JOIN wh_hospital h USING (hospital_id) GROUP BY 1").fetchall())
    admissions = dict(con.execute(
        "SELECT h.hospital_name, count(DISTINCT a.admission_id) FROM wh_admission a "
        "JOIN wh_hospital h USING (hospital_id) GROUP BY 1").fetchall())
    for r in A.approx_distinct_patients_by_hospital(spark, root).collect():
        assert abs(r["patients_estimate"] - exact[r["hospital_name"]]) <= 0.05 * exact[r["hospital_name"]]
        assert r["admissions"] == admissions[r["hospital_name"]]

    for r in A.approx_billing_quartiles(spark, root).collect():
        bills = sorted(
            float(b[0]) for b in con.execute(
                "SELECT billing_amount FROM (SELECT DISTINCT admission_id, admission_type, billing_amount "
                "FROM wh_admission) WHERE admission_type = ? AND billing_amount IS NOT NULL",
                [r["admission_type"]]).fetchall()
        )
        n = len(bills)
        assert r["bills"] == n
        # Ranks are whole numbers, so below 100 bills no bill can be nearer
        # than one rank to p*n in general; the bound is 0.01 n or one rank.
        for p, est in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = [i + 1 for i, b in enumerate(bills) if b == est]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1.0)

    counts = dict(con.execute(
        "SELECT doctor_id, count(DISTINCT admission_id) FROM wh_admission GROUP BY 1").fetchall())
    n_adm = con.execute("SELECT count(DISTINCT admission_id) FROM wh_admission").fetchall()[0][0]
    tenth = sorted(counts.values(), reverse=True)[9]
    top = {r["doctor_id"]: r["admissions_estimate"] for r in A.approx_top_doctors(spark, root).collect()}
    assert len(top) == 10
    for d, est in top.items():
        assert abs(est - counts[d]) <= 0.001 * n_adm and counts[d] >= tenth - 0.002 * n_adm
    for d, c in counts.items():
        if c > tenth + 0.002 * n_adm:
            assert d in top
