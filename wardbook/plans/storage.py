"""Jobs that store the admission table in a query-friendly layout and read it back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans.analytics import find_readmissions
from wardbook.session import ensure_utc, scratch_path
from wardbook.sources.layouts import cluster_by_patient, partition_by_month, read_partitioned
from wardbook.sources.warehouse import read_table


def clustered_admissions(
    spark: SparkSession, root: str, table: str | None = None, location: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Save admissions bucketed by patient and sorted by admission date; return the table."""
    ensure_utc(spark)
    name = table or f"admissions_by_patient_{uuid.uuid4().hex[:12]}"
    path = location or scratch_path(spark, "clustered-admissions")
    return cluster_by_patient(spark, read_table(spark, root, "wh_admission"), name, path, buckets)


def readmissions_from_clustered(spark: SparkSession, clustered: DataFrame, root: str) -> DataFrame:
    """Readmissions within 30 days computed from the patient-clustered table."""
    return find_readmissions(clustered, read_table(spark, root, "wh_patient"))


def partitioned_admissions(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Save admissions partitioned by admission year and month; return them read back."""
    ensure_utc(spark)
    path = location or scratch_path(spark, "partitioned-admissions")
    partition_by_month(read_table(spark, root, "wh_admission"), path)
    return read_partitioned(spark, path)


CLUSTERED_ADMISSIONS_SQL = "SELECT DISTINCT * FROM wh_admission"

PARTITIONED_ADMISSIONS_SQL = """
SELECT DISTINCT *, CAST(year(timezone('UTC', date_of_admission)) AS INTEGER) AS admission_year,
       CAST(month(timezone('UTC', date_of_admission)) AS INTEGER) AS admission_month
FROM wh_admission
"""
