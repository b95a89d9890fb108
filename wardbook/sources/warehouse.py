"""Reading the normalised warehouse.

The warehouse is eight Parquet tables in one folder, ``<root>/<name>.parquet``.  A
load writes them to a folder of its own inside ``root`` and, when all are there, adds
a row to ``<root>/finished_loads``.  Readers follow the last such row, so a load that
stops part-way is never seen, and the tables of the load before it stay readable.
Readers declare nothing eagerly: Catalyst prunes the columns each job uses and
pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.session import ensure_utc

# The eight warehouse tables, parents first (the load order).
WAREHOUSE_TABLES = [
    "wh_patient",
    "wh_doctor",
    "wh_hospital",
    "wh_insurance_provider",
    "wh_medical_condition",
    "wh_medication",
    "wh_admission",
    "wh_test_result",
]

# Warehouse column types; every id is a 64-bit integer.
WAREHOUSE_SCHEMAS = {
    "wh_patient": "patient_id bigint, name string, age int, gender string, blood_type string",
    "wh_doctor": "doctor_id bigint, doctor_name string",
    "wh_hospital": "hospital_id bigint, hospital_name string",
    "wh_insurance_provider": "insurance_id bigint, provider_name string",
    "wh_medical_condition": "condition_id bigint, condition_name string",
    "wh_medication": "medication_id bigint, medication_name string",
    "wh_admission": (
        "admission_id bigint, patient_id bigint, doctor_id bigint, hospital_id bigint, "
        "insurance_id bigint, condition_id bigint, medication_id bigint, "
        "date_of_admission timestamp, discharge_date timestamp, room_number int, "
        "admission_type string, billing_amount decimal(12,2)"
    ),
    "wh_test_result": "test_result_id bigint, admission_id bigint, test_result string",
}


def table_path(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + f"/{name}.parquet"
    return os.path.join(root, f"{name}.parquet")


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder with the tables of ``root``: that of its last finished load, or ``root`` itself without one."""
    try:
        loads = spark.read.schema("load string, number bigint").parquet(f"{root.rstrip('/')}/finished_loads")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return root
    last = loads.agg(F.max_by("load", "number")).first()[0]
    return f"{root.rstrip('/')}/{last}" if last else root


def finish_load(spark: SparkSession, root: str, load: str) -> None:
    """Let readers of ``root`` see the tables in its folder ``load``."""
    path = f"{root.rstrip('/')}/finished_loads"
    number = 0 if current_folder(spark, root) == root else spark.read.parquet(path).agg(F.max("number")).first()[0] + 1
    spark.range(1).select(F.lit(load).alias("load"), F.lit(number).cast("bigint").alias("number")).write.mode("append").parquet(path)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = WAREHOUSE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One warehouse table, with its declared schema, or another table that its load left beside it."""
    ensure_utc(spark)
    return _read(spark, current_folder(spark, root), name)


def create_warehouse(spark: SparkSession, root: str, overwrite: bool = False) -> None:
    """Create the eight tables, typed and empty; fail if one exists, unless ``overwrite`` is set."""
    for name, schema in WAREHOUSE_SCHEMAS.items():
        empty = spark.createDataFrame([], schema)
        empty.write.mode("overwrite" if overwrite else "errorifexists").parquet(table_path(root, name))


@dataclass
class Warehouse:
    """The eight warehouse tables as lazy DataFrames."""

    patient: DataFrame
    doctor: DataFrame
    hospital: DataFrame
    insurance_provider: DataFrame
    medical_condition: DataFrame
    medication: DataFrame
    admission: DataFrame
    test_result: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "wh_patient": self.patient,
            "wh_doctor": self.doctor,
            "wh_hospital": self.hospital,
            "wh_insurance_provider": self.insurance_provider,
            "wh_medical_condition": self.medical_condition,
            "wh_medication": self.medication,
            "wh_admission": self.admission,
            "wh_test_result": self.test_result,
        }


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    ensure_utc(spark)
    folder = current_folder(spark, root)
    t = {name: _read(spark, folder, name) for name in WAREHOUSE_TABLES}
    return Warehouse(
        patient=t["wh_patient"],
        doctor=t["wh_doctor"],
        hospital=t["wh_hospital"],
        insurance_provider=t["wh_insurance_provider"],
        medical_condition=t["wh_medical_condition"],
        medication=t["wh_medication"],
        admission=t["wh_admission"],
        test_result=t["wh_test_result"],
    )
