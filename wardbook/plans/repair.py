"""Rebuilding a warehouse whose tables break its own rules.

Parquet tables accept repeated entities, orphans and bad values.  This job
merges what is one entity, redirects references to it, sets aside what no rule
can admit, and loads the rest into new tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.plans.ingest import write_warehouse
from wardbook.session import scratch_path
from wardbook.sources.warehouse import WAREHOUSE_TABLES, read_table

# Entity table -> (its id, whether an admission needs it).
REFERENCES = {
    "wh_patient": ("patient_id", True),
    "wh_doctor": ("doctor_id", True),
    "wh_hospital": ("hospital_id", True),
    "wh_insurance_provider": ("insurance_id", True),
    "wh_medical_condition": ("condition_id", True),
    "wh_medication": ("medication_id", False),
}

REJECTED = "table_name string, id bigint, broken_rule string"


def _rejected(table: str, rows: DataFrame, id_col: str) -> DataFrame:
    return rows.where("broken_rule IS NOT NULL").select(F.lit(table).alias("table_name"), F.col(id_col).alias("id"), "broken_rule")


def repair(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The eight tables made to fit the rules, and the rejected rows with a rule that each breaks.

    Rows of an entity table that differ only in their id are one entity under its smallest id.
    """
    fixed: dict[str, DataFrame] = {}
    rejects = []
    admission = tables["wh_admission"].distinct()
    rule = F.lit(None).cast("string")
    for name, (id_col, needed) in REFERENCES.items():
        entity = tables[name]
        same = Window.partitionBy(*(c for c in entity.columns if c != id_col))
        negative = F.col("age") < 0 if name == "wh_patient" else F.lit(False)
        judged = (
            entity.distinct()
            .withColumn("kept", F.min(id_col).over(same))
            .withColumn("broken_rule", F.when(negative, "wh_patient.age >= 0"))
        )
        accepted = judged.where("broken_rule IS NULL")
        fixed[name] = accepted.where(F.col(id_col) == F.col("kept")).select(*entity.columns)
        rejects.append(_rejected(name, judged.where(F.col(id_col) == F.col("kept")), id_col))
        admission = admission.join(accepted.select(id_col, F.col("kept").alias(f"_{id_col}")), id_col, "left")
        if needed:
            rule = F.coalesce(rule, F.when(F.col(f"_{id_col}").isNull(), f"wh_admission.{id_col} in {name}"))
    positive = F.coalesce(F.col("billing_amount") > 0, F.lit(False))
    judged = admission.withColumn("broken_rule", F.coalesce(rule, F.when(~positive, "wh_admission.billing_amount > 0")))
    new_ids = {id_col for id_col, _needed in REFERENCES.values()}
    columns = [F.col(f"_{c}").alias(c) if c in new_ids else F.col(c) for c in tables["wh_admission"].columns]
    fixed["wh_admission"] = judged.where("broken_rule IS NULL").select(*columns)
    rejects.append(_rejected("wh_admission", judged, "admission_id"))

    known = judged.where("broken_rule IS NULL").select("admission_id", F.lit(True).alias("known"))
    results = (
        tables["wh_test_result"]
        .distinct()
        .join(known, "admission_id", "left")
        .withColumn(
            "broken_rule",
            F.when(F.col("test_result").isNull(), "wh_test_result.test_result is filled").when(
                F.col("known").isNull(), "wh_test_result.admission_id in wh_admission"
            ),
        )
    )
    fixed["wh_test_result"] = results.where("broken_rule IS NULL").select(*tables["wh_test_result"].columns)
    rejects.append(_rejected("wh_test_result", results, "test_result_id"))
    return fixed, reduce(DataFrame.unionByName, rejects)


def repair_counts(before: dict[str, DataFrame], after: dict[str, DataFrame], rejected: DataFrame) -> DataFrame:
    """Rows per table: read, merged into another row, rejected and written."""
    sizes = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(stage).alias("stage"), "n")
        for stage, tables in (("read", before), ("written", after))
        for name, df in tables.items()
    ]
    sizes.append(rejected.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).select("table_name", F.lit("rejected").alias("stage"), "n"))
    counts = reduce(DataFrame.unionByName, sizes).groupBy("table_name").pivot("stage", ["read", "rejected", "written"]).sum("n").na.fill(0)
    merged = F.col("read") - F.col("rejected") - F.col("written")
    return counts.select("table_name", "read", merged.alias("merged"), "rejected", "written")


def warehouse_repair(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the warehouse in ``root`` into a new one that keeps every rule; return its admissions.

    The new warehouse goes to ``target`` (default: a fresh folder under the
    shared checkpoint folder), with ``rejected_rows`` and ``repair_counts`` beside
    its tables.  If the load fails, readers see no tables there.
    """
    target = (target or scratch_path(spark, "repaired")).rstrip("/")
    before = {name: read_table(spark, root, name) for name in WAREHOUSE_TABLES}

    # The rules are checked on stored tables, so nothing is repaired twice.
    staging = scratch_path(spark, "repair-staging")
    fixed, rejected = repair(before)
    for name, df in {**fixed, "rejected_rows": rejected}.items():
        df.write.parquet(f"{staging}/{name}.parquet")
    after = {name: read_table(spark, staging, name) for name in WAREHOUSE_TABLES}
    left_out = spark.read.schema(REJECTED).parquet(f"{staging}/rejected_rows.parquet")

    def beside(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
        written = {f"wh_{name}": df for name, df in stored.items()}
        return {"rejected_rows": left_out, "repair_counts": repair_counts(before, written, left_out).coalesce(1)}

    write_warehouse(spark, {name.removeprefix("wh_"): df for name, df in after.items()}, target, beside=beside)
    return read_table(spark, target, "wh_admission")


WAREHOUSE_REPAIR_SQL = """
WITH p AS (SELECT *, min(patient_id) OVER (PARTITION BY name, age, gender, blood_type) AS kept FROM wh_patient),
d AS (SELECT *, min(doctor_id) OVER (PARTITION BY doctor_name) AS kept FROM wh_doctor),
h AS (SELECT *, min(hospital_id) OVER (PARTITION BY hospital_name) AS kept FROM wh_hospital),
i AS (SELECT *, min(insurance_id) OVER (PARTITION BY provider_name) AS kept FROM wh_insurance_provider),
c AS (SELECT *, min(condition_id) OVER (PARTITION BY condition_name) AS kept FROM wh_medical_condition),
m AS (SELECT *, min(medication_id) OVER (PARTITION BY medication_name) AS kept FROM wh_medication)
SELECT DISTINCT a.admission_id, p.kept AS patient_id, d.kept AS doctor_id, h.kept AS hospital_id,
       i.kept AS insurance_id, c.kept AS condition_id, m.kept AS medication_id,
       a.date_of_admission, a.discharge_date, a.room_number, a.admission_type, a.billing_amount
FROM wh_admission a
JOIN p ON p.patient_id = a.patient_id AND p.age >= 0
JOIN d ON d.doctor_id = a.doctor_id
JOIN h ON h.hospital_id = a.hospital_id
JOIN i ON i.insurance_id = a.insurance_id
JOIN c ON c.condition_id = a.condition_id
LEFT JOIN m ON m.medication_id = a.medication_id
WHERE a.billing_amount > 0
"""
