"""Warehouse checks against the same questions in DuckDB SQL, plus planted faults."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck
from wardbook.plans import quality as Q

CASES = [
    (Q.check_foreign_keys, Q.CHECK_FOREIGN_KEYS_SQL),
    (Q.check_not_null, Q.CHECK_NOT_NULL_SQL),
    (Q.check_unique, Q.CHECK_UNIQUE_SQL),
    (Q.check_ranges, Q.CHECK_RANGES_SQL),
    (Q.patient_natural_key_duplicates, Q.PATIENT_NATURAL_KEY_DUPLICATES_SQL),
    (Q.table_row_counts, Q.TABLE_ROW_COUNTS_SQL),
    (Q.check_required_tables, Q.CHECK_REQUIRED_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.fixture
def partial_warehouse(tmp_out):
    """A copy of the small warehouse without its medication table."""
    src = data_dir("sf0.001")
    for name in os.listdir(src):
        if name.startswith("wh_") and name != "wh_medication.parquet":
            path = os.path.join(src, name)
            if os.path.isdir(path):
                shutil.copytree(path, os.path.join(tmp_out, name))
            else:
                shutil.copy(path, os.path.join(tmp_out, name))
    return tmp_out


def test_missing_table_is_reported_not_fatal(spark, partial_warehouse):
    present = {r[0]: r[1] for r in Q.check_required_tables(spark, partial_warehouse).collect()}
    assert present["wh_medication"] is False and sum(present.values()) == 7
    counts = {r[0]: r[1] for r in Q.table_row_counts(spark, partial_warehouse).collect()}
    assert counts["wh_medication"] is None and counts["wh_admission"] > 0
    report = Q.quality_report(spark, partial_warehouse)
    missing = report.where("check = 'table'").collect()
    assert [(r["table_name"], r["rule"], r["failures"]) for r in missing] == [("wh_medication", "present", 1)]


def test_report_covers_every_rule_and_gate_fails(spark, tmp_out):
    root = data_dir("odd")
    report = Q.warehouse_quality_report(spark, root, report_path=tmp_out + "/r")
    by_check = {r[0]: r[1] for r in report.groupBy("check").count().collect()}
    assert by_check == {"foreign_key": 7, "not_null": 27, "unique": 13, "range": 2}
    assert report.where("failures > 0").count() > 0
    with pytest.raises(Q.WarehouseCheckFailed):
        Q.warehouse_quality_gate(spark, root, report_path=tmp_out + "/r2")
    # The report is written before the run fails.
    assert spark.read.parquet(tmp_out + "/r2").count() == report.count()


def test_smoke_test_has_every_section(spark):
    out = Q.warehouse_smoke_test(spark, data_dir("sf0.001"))
    sections = {r[0]: r[1] for r in out.groupBy("section").count().collect()}
    assert sections == {"tables": 8, "row_counts": 8, "orphans": 7, "sample_query": 10}
    assert out.where(F.col("value").isNull()).count() == 0
