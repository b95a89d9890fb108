"""The repaired warehouse keeps its rules, accounts for every row and stays as it is when repaired again."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck
from wardbook.plans import repair
from wardbook.plans.frames import display_labels
from wardbook.sources.warehouse import WAREHOUSE_TABLES, read_table


def test_repaired_admissions_match_sql_and_repairing_again_changes_nothing(spark, tmp_out):
    root = data_dir("odd")
    once, twice = tmp_out + "/once", tmp_out + "/twice"
    assert_same_rows(repair.warehouse_repair(spark, root, once), duck(root), repair.WAREHOUSE_REPAIR_SQL)
    counts = {r.table_name: r for r in read_table(spark, once, "repair_counts").collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)
    assert all(r.merged >= 0 for r in counts.values())
    assert counts["wh_admission"].merged > 0 and counts["wh_admission"].rejected > 0

    repair.warehouse_repair(spark, once, twice)
    assert all(r.merged == r.rejected == 0 for r in read_table(spark, twice, "repair_counts").collect())
    for name in WAREHOUSE_TABLES:
        assert sorted(read_table(spark, once, name).collect(), key=str) == sorted(read_table(spark, twice, name).collect(), key=str)


def test_labels_fall_back_to_keys_and_then_to_unknown(spark):
    df = spark.createDataFrame([("", 4), (None, 5)], "hospital_name string, hospital_key int")
    assert [tuple(r) for r in df.select(*display_labels(df)).collect()] == [
        ("", "Unknown Doctor", "Standard"),
        ("Hospital 5", "Unknown Doctor", "Standard"),
    ]
    unkeyed = df.drop("hospital_key")
    assert [r[0] for r in unkeyed.select(*display_labels(unkeyed)).collect()] == ["", "Unknown"]
