"""What loads leave behind: rejected rows, counts, all tables or none, saved star tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardbook.plans import star
from wardbook.sources.warehouse import WAREHOUSE_TABLES, read_warehouse


def test_star_models_are_saved_as_tables_on_request(spark, tmp_out):
    spark.sql(f"CREATE DATABASE saved_star LOCATION '{tmp_out}/star'")
    built = star.build_star(read_warehouse(spark, data_dir("sf0.001")))
    names = star.publish_star(spark, built, "table", "saved_star")
    assert len(names) == 14 and all(spark.catalog.tableExists(n) for n in names.values())
    assert spark.table("saved_star.fact_admissions").count() == built.fact.count() > 0
