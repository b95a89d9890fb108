"""Deliveries that come late, in parts, or to a warehouse that already has rows."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardbook.plans import dashboard, quality


def test_a_damaged_table_is_reported(spark, tmp_out):
    for name in quality.WAREHOUSE_TABLES:
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", f"{tmp_out}/{name}.parquet")
    with open(f"{tmp_out}/wh_medication.parquet", "wb") as f:
        f.write(b"damaged on purpose for this test")
    present = {r.table_name: r.present for r in quality.check_required_tables(spark, tmp_out).collect()}
    assert [n for n, p in present.items() if not p] == ["wh_medication"]
    counts = {r.table_name: r.row_count for r in quality.table_row_counts(spark, tmp_out).collect()}
    assert counts["wh_medication"] is None and counts["wh_patient"] > 0
    assert quality.warehouse_smoke_test(spark, tmp_out).count() > 0


def test_date_bounds_read_only_what_they_need(spark, capsys):
    dashboard.date_bounds(spark, data_dir("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert "InMemoryTableScan" not in plan
    assert "ReadSchema: struct<date_of_admission:timestamp>" in plan
