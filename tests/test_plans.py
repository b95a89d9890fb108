"""Plans that must stay cheap on large tables, and the quartiles of large groups."""

from __future__ import annotations

import glob
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardbook.plans import dashboard, quality, star


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_headline_figures_join_only_test_results(spark):
    text = plan(dashboard.kpi_summary(spark, data_dir("sf0.001")))
    assert text.count("Join ") == 1 and text.count("Relation ") == 2
    flt = dashboard.DashboardFilter(insurers=["Medicare"])
    assert plan(dashboard.kpi_summary(spark, data_dir("sf0.001"), flt)).count("Join ") == 2


def test_the_fact_shuffles_admissions_once(spark):
    fact = star.star_build(spark, data_dir("sf0.001")).hint("merge")
    text = fact._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") <= 2


def large_plan(spark, build) -> str:
    """The physical plan of ``build()`` when Spark takes no table for small by itself."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_task_holds_the_facts_rows_once(spark):
    text = large_plan(spark, lambda: star.star_build(spark, data_dir("sf0.001")))
    # One sort serves to find copies and to join the test results.
    assert "HashAggregate" not in text and text.count(" Sort ") == 2


def test_foreign_keys_read_each_table_once(spark):
    text = plan(quality.check_foreign_keys(spark, data_dir("sf0.001")))
    # The ids serve for the counts and for the samples, whose equal shuffles Spark runs once.
    assert text.count("Relation ") == 2 * 8 and "LeftAnti" not in text
