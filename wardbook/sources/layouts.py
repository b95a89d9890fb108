"""Stored layouts of the admission table.

* Clustered by patient: a bucketed table, hash-bucketed on ``patient_id`` and
  sorted by (patient_id, date_of_admission) inside each bucket, one file per
  bucket.  Per-patient scans (readmissions, episodes) read it already
  partitioned by patient, so their window needs no shuffle.
* Partitioned by month: Parquet folders ``admission_year=Y/admission_month=M``,
  so a date-range query reads only the matching folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.plans.common import distinct_admissions
from wardbook.plans.star import ADMISSION_COLUMNS


def default_buckets(spark: SparkSession) -> int:
    """Bucket count: the session's shuffle partition count, so joins and windows line up."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def cluster_by_patient(
    spark: SparkSession, admission: DataFrame, table: str, location: str, buckets: int | None = None
) -> DataFrame:
    """Save distinct admissions as a table bucketed and sorted by patient; return it.

    ``repartition(n, patient_id)`` puts exactly one bucket in each write task
    (both use Spark's Murmur3 hash), so every bucket is one sorted file.
    """
    n = buckets or default_buckets(spark)
    (
        distinct_admissions(admission, ADMISSION_COLUMNS)
        .select(*ADMISSION_COLUMNS)
        .repartition(n, "patient_id")
        .write.mode("errorifexists")
        .option("path", location)
        .bucketBy(n, "patient_id")
        .sortBy("patient_id", "date_of_admission")
        .saveAsTable(table)
    )
    return spark.table(table)


def partition_by_month(admission: DataFrame, location: str) -> None:
    """Write distinct admissions partitioned by UTC admission year and month.

    Rebalancing gives a month as many write tasks, and so files, as its size asks for,
    and lets small months share a task.
    """
    (
        distinct_admissions(admission, ADMISSION_COLUMNS)
        .select(*ADMISSION_COLUMNS)
        .withColumn("admission_year", F.year("date_of_admission"))
        .withColumn("admission_month", F.month("date_of_admission"))
        .hint("rebalance", "admission_year", "admission_month")
        .write.mode("errorifexists")
        .partitionBy("admission_year", "admission_month")
        .parquet(location)
    )


def read_partitioned(spark: SparkSession, location: str) -> DataFrame:
    """The month-partitioned admissions with their year and month columns."""
    schema = (
        "admission_id bigint, patient_id bigint, doctor_id bigint, hospital_id bigint, insurance_id bigint, "
        "condition_id bigint, medication_id bigint, date_of_admission timestamp, discharge_date timestamp, "
        "room_number int, admission_type string, billing_amount decimal(12,2), "
        "admission_year int, admission_month int"
    )
    return spark.read.schema(schema).parquet(location)


def admissions_between(spark: SparkSession, location: str, start: dt.date, end: dt.date) -> DataFrame:
    """Admissions with a UTC admission date from ``start`` to ``end``, reading only their months."""
    ym = F.col("admission_year") * 12 + F.col("admission_month")
    lo, hi = start.year * 12 + start.month, end.year * 12 + end.month
    day = F.to_date("date_of_admission")
    return read_partitioned(spark, location).where(ym.between(lo, hi) & day.between(F.lit(start), F.lit(end)))
