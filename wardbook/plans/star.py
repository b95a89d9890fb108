"""Staging models, star schema and the dashboard's wide frame.

The modelling layer is a chain of DataFrame functions: staging models are
one-to-one projections of the warehouse tables, dimensions rename each id to
its ``*_key``, and the fact holds one row per admission and test result.
``publish_star`` exposes the models by name, as temporary views by default
or as saved tables on request.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions import date_key, floor_days_between
from wardbook.operators.sequence import with_previous, within_gap
from wardbook.plans.frames import display_labels
from wardbook.sources.warehouse import Warehouse, read_table, read_warehouse

ADMISSION_COLUMNS = [
    "admission_id",
    "patient_id",
    "doctor_id",
    "hospital_id",
    "insurance_id",
    "condition_id",
    "medication_id",
    "date_of_admission",
    "discharge_date",
    "room_number",
    "admission_type",
    "billing_amount",
]

FACT_COLUMNS = [
    "admission_key",
    "patient_key",
    "doctor_key",
    "hospital_key",
    "insurer_key",
    "condition_key",
    "date_of_admission",
    "discharge_date",
    "room_number",
    "admission_type",
    "billing_amount",
    "tr",
]

WIDE_COLUMNS = FACT_COLUMNS + [
    "hospital_name",
    "doctor_name",
    "age",
    "gender",
    "blood_type",
    "insurance_provider",
    "medical_condition",
    "display_hospital",
    "display_doctor",
    "display_type",
]


# --------------------------------------------------------------------------
# Staging models: one projection per warehouse table
# --------------------------------------------------------------------------


def staging_models(wh: Warehouse) -> dict[str, DataFrame]:
    """The eight staging models.  The admission model leaves out medication_id."""
    return {
        "stg_patient": wh.patient.select("patient_id", "name", "age", "gender", "blood_type"),
        "stg_doctor": wh.doctor.select("doctor_id", "doctor_name"),
        "stg_hospital": wh.hospital.select("hospital_id", "hospital_name"),
        "stg_insurance_provider": wh.insurance_provider.select("insurance_id", "provider_name"),
        "stg_medical_condition": wh.medical_condition.select("condition_id", "condition_name"),
        "stg_medication": wh.medication.select("medication_id", "medication_name"),
        "stg_admission": wh.admission.select(*[c for c in ADMISSION_COLUMNS if c != "medication_id"]),
        "stg_test_result": wh.test_result.select("test_result_id", "admission_id", "test_result"),
    }


def dimensions(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five star dimensions: staging models with each id renamed to its key."""
    return {
        "dim_patient": stg["stg_patient"].withColumnRenamed("patient_id", "patient_key"),
        "dim_doctor": stg["stg_doctor"].withColumnRenamed("doctor_id", "doctor_key"),
        "dim_hospital": stg["stg_hospital"].withColumnRenamed("hospital_id", "hospital_key"),
        "dim_insurer": stg["stg_insurance_provider"].withColumnRenamed("insurance_id", "insurer_key"),
        "dim_medical_condition": stg["stg_medical_condition"].withColumnRenamed("condition_id", "condition_key"),
    }


#: The fact's columns that have another name in the warehouse.
_FACT_SOURCES = {
    "admission_key": "admission_id",
    "patient_key": "patient_id",
    "doctor_key": "doctor_id",
    "hospital_key": "hospital_id",
    "insurer_key": "insurance_id",
    "condition_key": "condition_id",
}


def fact_admissions(
    stg_admission: DataFrame, stg_test_result: DataFrame, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """One row per admission and matching test result, with ``columns``; NULL ``tr`` without one.

    Repeated admission loads are kept once.  Admissions are dealt out by
    admission_id before that and sorted once, so the join that follows needs neither a
    second shuffle nor a second sort, and a task holds its rows once, on disk if need be.
    """
    own = [F.col(_FACT_SOURCES.get(c, c)).alias(c) for c in columns if c not in ("admission_key", "tr")]
    dealt = stg_admission.select("admission_id", *own).repartition("admission_id")
    copy = F.row_number().over(Window.partitionBy("admission_id", *[c for c in dealt.columns if c != "admission_id"]).orderBy("admission_id"))
    adm = dealt.withColumn("_copy", copy).where("_copy = 1").drop("_copy")
    tests = stg_test_result.select("admission_id", F.col("test_result").alias("tr"))
    return adm.join(tests, "admission_id", "left").withColumnRenamed("admission_id", "admission_key").select(*columns)


@dataclass
class Star:
    staging: dict[str, DataFrame]
    dims: dict[str, DataFrame]
    fact: DataFrame

    def models(self) -> dict[str, DataFrame]:
        return {**self.staging, **self.dims, "fact_admissions": self.fact}


def build_star(wh: Warehouse) -> Star:
    stg = staging_models(wh)
    return Star(stg, dimensions(stg), fact_admissions(stg["stg_admission"], stg["stg_test_result"]))


def publish_star(spark: SparkSession, star: Star, mode: str = "view", database: str = "default") -> dict[str, str]:
    """Expose every model by name.

    ``mode="view"`` registers temporary views (nothing is computed);
    ``mode="table"`` saves each model as a table of ``database``, which outlives
    the session.  A table that exists is an error.  Returns model name -> the
    name to read it by.
    """
    published = {}
    for name, df in star.models().items():
        if mode == "view":
            df.createOrReplaceTempView(name)
            published[name] = name
        elif mode == "table":
            published[name] = f"{database}.{name}"
            df.write.mode("errorifexists").saveAsTable(published[name])
        else:
            raise ValueError(f"unknown publish mode {mode!r}; use 'view' or 'table'")
    return published


def star_build(spark: SparkSession, root: str) -> DataFrame:
    """Publish the staging models, dimensions and fact as views; return the fact."""
    star = build_star(read_warehouse(spark, root))
    publish_star(spark, star, "view")
    return star.fact


STAR_BUILD_SQL = """
WITH a AS (SELECT DISTINCT * FROM wh_admission)
SELECT a.admission_id AS admission_key, a.patient_id AS patient_key, a.doctor_id AS doctor_key,
       a.hospital_id AS hospital_key, a.insurance_id AS insurer_key, a.condition_id AS condition_key,
       a.date_of_admission, a.discharge_date, a.room_number, a.admission_type, a.billing_amount,
       t.test_result AS tr
FROM a LEFT JOIN wh_test_result t ON t.admission_id = a.admission_id
"""


# --------------------------------------------------------------------------
# The dashboard frame
# --------------------------------------------------------------------------


#: Where the frame's other columns come from: the dimension, its key, and the column's name there.
_DIMENSION_COLUMNS = {
    "hospital_name": ("dim_hospital", "hospital_key", "hospital_name"),
    "doctor_name": ("dim_doctor", "doctor_key", "doctor_name"),
    "age": ("dim_patient", "patient_key", "age"),
    "gender": ("dim_patient", "patient_key", "gender"),
    "blood_type": ("dim_patient", "patient_key", "blood_type"),
    "insurance_provider": ("dim_insurer", "insurer_key", "provider_name"),
    "medical_condition": ("dim_medical_condition", "condition_key", "condition_name"),
}
_LABEL_COLUMNS = {
    "display_hospital": ["hospital_name", "hospital_key"],
    "display_doctor": ["doctor_name", "doctor_key"],
    "display_type": ["admission_type"],
}


def _with_sources(columns: Sequence[str]) -> list[str]:
    """``columns`` with those that their labels are made of, each once."""
    return list(dict.fromkeys(source for c in columns for source in _LABEL_COLUMNS.get(c, [c])))


def fact_columns_of(columns: Sequence[str]) -> list[str]:
    """The fact's columns that a dashboard frame with ``columns`` is made of."""
    wanted = {_DIMENSION_COLUMNS[c][1] if c in _DIMENSION_COLUMNS else c for c in _with_sources(columns)}
    return [c for c in FACT_COLUMNS if c in wanted]


def widen(fact: DataFrame, dims: dict[str, DataFrame], columns: Sequence[str] = WIDE_COLUMNS) -> DataFrame:
    """The fact widened to ``columns``: dimension attributes and display labels.

    Only the dimensions that have one of these columns are joined.  Left joins
    keep every fact row; a key without a dimension row gives NULLs.  Dimensions
    with a fixed vocabulary are tiny and AQE broadcasts them; patients grow with
    the data and join by sort-merge, with AQE splitting partitions of frequent patients.
    """
    joined: dict[tuple[str, str], list[Column]] = {}
    for column in _with_sources(columns):
        if column in _DIMENSION_COLUMNS:
            dim, key, name = _DIMENSION_COLUMNS[column]
            joined.setdefault((dim, key), []).append(F.col(name).alias(column))
    w = fact
    # Patients first: they are too many to broadcast, and rows are still narrow when they meet them.
    for (dim, key), attributes in sorted(joined.items(), key=lambda of: of[0][0] != "dim_patient"):
        w = w.join(dims[dim].select(key, *attributes), key, "left")
    labels = dict(zip(_LABEL_COLUMNS, display_labels(w)))
    return w.select(*[labels.get(c, c) for c in columns])


def build_wide(wh: Warehouse, columns: Sequence[str] = WIDE_COLUMNS) -> DataFrame:
    """The dashboard frame with ``columns``, made of the tables that they need."""
    stg = staging_models(wh)
    fact = fact_admissions(stg["stg_admission"], stg["stg_test_result"], fact_columns_of(columns))
    return widen(fact, dimensions(stg), columns)


def wide_admissions(spark: SparkSession, root: str, persist: bool = True) -> DataFrame:
    """The dashboard frame, persisted for reuse by every dashboard product."""
    w = build_wide(read_warehouse(spark, root))
    return w.persist(StorageLevel.MEMORY_AND_DISK) if persist else w


WIDE_ADMISSIONS_SQL = """
WITH a AS (SELECT DISTINCT * FROM wh_admission),
f AS (
  SELECT a.admission_id AS admission_key, a.patient_id AS patient_key, a.doctor_id AS doctor_key,
         a.hospital_id AS hospital_key, a.insurance_id AS insurer_key, a.condition_id AS condition_key,
         a.date_of_admission, a.discharge_date, a.room_number, a.admission_type, a.billing_amount,
         t.test_result AS tr
  FROM a LEFT JOIN wh_test_result t ON t.admission_id = a.admission_id)
SELECT f.*, h.hospital_name, d.doctor_name, p.age, p.gender, p.blood_type,
       i.provider_name AS insurance_provider, c.condition_name AS medical_condition,
       coalesce(h.hospital_name, 'Hospital ' || CAST(f.hospital_key AS VARCHAR)) AS display_hospital,
       coalesce(d.doctor_name, 'Dr. ' || CAST(f.doctor_key AS VARCHAR)) AS display_doctor,
       coalesce(f.admission_type, 'Standard') AS display_type
FROM f
LEFT JOIN wh_hospital h ON h.hospital_id = f.hospital_key
LEFT JOIN wh_doctor d ON d.doctor_id = f.doctor_key
LEFT JOIN wh_patient p ON p.patient_id = f.patient_key
LEFT JOIN wh_insurance_provider i ON i.insurance_id = f.insurer_key
LEFT JOIN wh_medical_condition c ON c.condition_id = f.condition_key
"""


# --------------------------------------------------------------------------
# Extended fact, calendar and patient age groups
# --------------------------------------------------------------------------


def extend_fact(admission: DataFrame, max_days: int = 30) -> DataFrame:
    """Per distinct admission: medication key, stay, readmission flag, date keys."""
    adm = admission.select(
        "admission_id", "patient_id", "medication_id", "date_of_admission", "discharge_date"
    )
    flagged = with_previous(adm, "patient_id", "date_of_admission", "admission_id")
    return flagged.select(
        F.col("admission_id").alias("admission_key"),
        F.col("medication_id").alias("medication_key"),
        floor_days_between("date_of_admission", "discharge_date").alias("length_of_stay_days"),
        within_gap("prev_ts", "date_of_admission", max_days).alias("is_readmission"),
        date_key("date_of_admission").cast("int").alias("admission_date_key"),
        date_key("discharge_date").cast("int").alias("discharge_date_key"),
    )


def dim_medication(medication: DataFrame) -> DataFrame:
    return medication.select(F.col("medication_id").alias("medication_key"), "medication_name")


def fact_admissions_extended(spark: SparkSession, root: str) -> DataFrame:
    """Each admission with medication key, length of stay, readmission flag and date keys.

    Also publishes ``dim_medication`` as a view.
    """
    dim_medication(read_table(spark, root, "wh_medication")).createOrReplaceTempView("dim_medication")
    return extend_fact(read_table(spark, root, "wh_admission"))


FACT_ADMISSIONS_EXTENDED_SQL = """
WITH a AS (SELECT DISTINCT admission_id, patient_id, medication_id, date_of_admission, discharge_date
           FROM wh_admission),
l AS (
  SELECT *, lag(date_of_admission) OVER (
    PARTITION BY patient_id ORDER BY date_of_admission, admission_id) AS prev
  FROM a)
SELECT admission_id AS admission_key, medication_id AS medication_key,
       CAST(floor((epoch_us(discharge_date) - epoch_us(date_of_admission)) / 86400000000.0) AS INTEGER)
         AS length_of_stay_days,
       coalesce(epoch_us(date_of_admission) - epoch_us(prev) <= 30 * 86400000000, false) AS is_readmission,
       CAST(strftime(timezone('UTC', date_of_admission), '%Y%m%d') AS INTEGER) AS admission_date_key,
       CAST(strftime(timezone('UTC', discharge_date), '%Y%m%d') AS INTEGER) AS discharge_date_key
FROM l
"""


def calendar(admission: DataFrame) -> DataFrame:
    """One row per UTC date from the first admission to the last admission or discharge.

    The bounds come from one global aggregate; ``sequence`` then expands the
    single bounds row, so the output (a few thousand dates) is produced in one
    small task whatever the size of the admissions table.
    """
    bounds = admission.agg(
        F.min(F.to_date("date_of_admission")).alias("lo"),
        F.greatest(F.max(F.to_date("date_of_admission")), F.max(F.to_date("discharge_date"))).alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "EEEE").alias("day_of_week"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter"),
    )


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension covering the admission data, with no gaps."""
    return calendar(read_table(spark, root, "wh_admission"))


DIM_DATE_SQL = """
WITH b AS (
  SELECT min(CAST(timezone('UTC', date_of_admission) AS DATE)) AS lo,
         greatest(max(CAST(timezone('UTC', date_of_admission) AS DATE)),
                  max(CAST(timezone('UTC', discharge_date) AS DATE))) AS hi
  FROM wh_admission),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, dayname(date) AS day_of_week,
       'Q' || CAST(quarter(date) AS VARCHAR) AS quarter
FROM d
"""

# Age bands of the patient dimension: (label, lowest age, highest age).
AGE_GROUPS = [("0-17", 0, 17), ("18-34", 18, 34), ("35-49", 35, 49), ("50-64", 50, 64), ("65+", 65, None)]


def add_age_group(patient: DataFrame) -> DataFrame:
    age = F.col("age")
    band = None
    for label, lo, hi in AGE_GROUPS:
        cond = (age >= lo) if hi is None else age.between(lo, hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return patient.select(
        F.col("patient_id").alias("patient_key"), "name", "age", "gender", "blood_type", band.alias("age_group")
    )


def patient_age_group(spark: SparkSession, root: str) -> DataFrame:
    """The patient dimension with an age group; NULL for a negative age."""
    return add_age_group(read_table(spark, root, "wh_patient"))


PATIENT_AGE_GROUP_SQL = """
SELECT patient_id AS patient_key, name, age, gender, blood_type,
       CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 34 THEN '18-34'
            WHEN age BETWEEN 35 AND 49 THEN '35-49' WHEN age BETWEEN 50 AND 64 THEN '50-64'
            WHEN age >= 65 THEN '65+' END AS age_group
FROM wh_patient
"""
