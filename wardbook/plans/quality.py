"""Warehouse integrity checks.

Parquet tables accept any rows, so each warehouse rule (keys, NOT NULL,
UNIQUE, CHECK ranges) is a job that returns a report.  Every rule appears in
its report, with 0 failures when clean.  Each check reads only the columns it
needs; counts use one aggregate per table, and orphan and duplicate searches
are anti-joins and group-bys that Spark distributes (AQE splits skewed keys).
"""

from __future__ import annotations

import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.plans.analytics import top_condition_hospital_pairs
from wardbook.sources.warehouse import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES, current_folder, read_table

# Foreign keys: (relation, child table, child column, parent table, parent column, null allowed).
FOREIGN_KEYS = [
    ("admission.patient_id", "wh_admission", "patient_id", "wh_patient", "patient_id", False),
    ("admission.doctor_id", "wh_admission", "doctor_id", "wh_doctor", "doctor_id", False),
    ("admission.hospital_id", "wh_admission", "hospital_id", "wh_hospital", "hospital_id", False),
    ("admission.insurance_id", "wh_admission", "insurance_id", "wh_insurance_provider", "insurance_id", False),
    ("admission.condition_id", "wh_admission", "condition_id", "wh_medical_condition", "condition_id", False),
    ("admission.medication_id", "wh_admission", "medication_id", "wh_medication", "medication_id", True),
    ("test_result.admission_id", "wh_test_result", "admission_id", "wh_admission", "admission_id", False),
]

# Columns that may hold NULL; every other warehouse column must be filled.
NULLABLE = {"wh_admission": {"medication_id", "discharge_date", "room_number"}}

# Columns whose non-NULL values must be unique.
UNIQUE_COLUMNS = [
    ("wh_patient", "patient_id"),
    ("wh_doctor", "doctor_id"),
    ("wh_hospital", "hospital_id"),
    ("wh_insurance_provider", "insurance_id"),
    ("wh_medical_condition", "condition_id"),
    ("wh_medication", "medication_id"),
    ("wh_admission", "admission_id"),
    ("wh_test_result", "test_result_id"),
    ("wh_doctor", "doctor_name"),
    ("wh_hospital", "hospital_name"),
    ("wh_insurance_provider", "provider_name"),
    ("wh_medical_condition", "condition_name"),
    ("wh_medication", "medication_name"),
]

# CHECK constraints: (table, rule text, failing-row predicate).  NULL passes.
RANGE_RULES = [
    ("wh_patient", "age >= 0", "age < 0"),
    ("wh_admission", "billing_amount > 0", "billing_amount <= 0"),
]


def _columns(name: str) -> list[str]:
    # Split on commas outside parentheses, so decimal(12,2) stays whole.
    parts = re.split(r",(?![^()]*\))", WAREHOUSE_SCHEMAS[name])
    return [part.strip().split(" ")[0] for part in parts]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def readable_tables(spark: SparkSession, root: str) -> dict[str, bool]:
    """Whether each warehouse table exists under ``root`` and its files can be opened."""
    present = {}
    folder = current_folder(spark, root).rstrip("/")
    for name in WAREHOUSE_TABLES:
        try:
            spark.read.parquet(f"{folder}/{name}.parquet").agg(F.count(F.lit(1))).collect()
            present[name] = True
        except (PySparkException, Py4JJavaError):
            present[name] = False
    return present


def check_required_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per required warehouse table: does it exist and read."""
    present = readable_tables(spark, root)
    return spark.createDataFrame(
        [(n, present[n]) for n in WAREHOUSE_TABLES], "table_name string, present boolean"
    )


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every warehouse table; NULL for a missing or unreadable table."""
    present = readable_tables(spark, root)
    frames = []
    for name in WAREHOUSE_TABLES:
        if present[name]:
            df = read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            df = spark.range(1).select(F.lit(None).cast("bigint").alias("row_count"))
        frames.append(df.select(F.lit(name).alias("table_name"), "row_count"))
    return _union(frames)


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relation: orphan rows, distinct orphan ids and the 5 smallest orphan ids.

    Each table is read once and gives its ids for all relations, as a child's or as a
    parent's, tagged with the relation.  One grouping by relation and id then shows which
    ids no parent has.
    """
    relations = [r for r in FOREIGN_KEYS if r[1] in tables and r[3] in tables]
    ids: dict[str, list[Column]] = {}
    for relation, child, col, parent, pcol, _nullable in relations:
        for table, column, rows in ((child, col, 1), (parent, pcol, 0)):
            tagged = F.struct(F.lit(relation).alias("relation"), F.col(column).alias("v"), F.lit(rows).alias("rows"))
            ids.setdefault(table, []).append(tagged)
    tagged = _union([tables[table].select(F.inline(F.array(*columns))) for table, columns in ids.items()])
    # A NULL key matches no parent, so a relation that may have none leaves it out.
    nullable = [r[0] for r in relations if r[5]]
    orphans = (
        tagged.where(F.col("v").isNotNull() | ((F.col("rows") == 1) & ~F.col("relation").isin(nullable)))
        .groupBy("relation", "v")
        .agg(F.sum("rows").alias("rows"), F.min("rows").alias("least"))
        .where("least = 1")
    )
    stats = orphans.groupBy("relation").agg(F.sum("rows").alias("orphan_rows"), F.count("v").alias("orphan_ids"))
    first = F.row_number().over(Window.partitionBy("relation").orderBy("v"))
    samples = (
        orphans.where("v IS NOT NULL")
        .select("relation", "v", first.alias("place"))
        .where("place <= 5")
        .groupBy("relation")
        .agg(F.sort_array(F.collect_list("v")).alias("sample"))
    )
    spark = next(iter(tables.values())).sparkSession
    return (
        spark.createDataFrame([(r[0],) for r in relations], "relation string")
        .join(stats, "relation", "left")
        .join(samples, "relation", "left")
        .select(
            "relation",
            F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.coalesce("orphan_ids", F.lit(0)).cast("bigint").alias("orphan_ids"),
            F.coalesce("sample", F.array().cast("array<bigint>")).alias("sample"),
        )
    )


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per required column: rows where it is NULL.  One aggregate pass per table."""
    frames = []
    for name in WAREHOUSE_TABLES:
        if name not in tables:
            continue
        cols = [c for c in _columns(name) if c not in NULLABLE.get(name, set())]
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(
            counts.unpivot([], cols, "column", "failures").select(
                F.lit(name).alias("table_name"), "column", "failures"
            )
        )
    return _union(frames)


def unique_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per unique column: distinct non-NULL values found in more than one row."""
    frames = []
    for name, col in UNIQUE_COLUMNS:
        if name not in tables:
            continue
        dupes = (
            tables[name].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
        )
        frames.append(
            dupes.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(name).alias("table_name"), F.lit(col).alias("column"), "failures"
            )
        )
    return _union(frames)


def range_report(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name, rule, failing in RANGE_RULES:
        if name not in tables:
            continue
        frames.append(
            tables[name].agg(F.count_if(F.expr(failing)).alias("failures")).select(
                F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), "failures"
            )
        )
    return _union(frames)


def _tables(spark: SparkSession, root: str, only_present: bool = False) -> dict[str, DataFrame]:
    present = readable_tables(spark, root) if only_present else {n: True for n in WAREHOUSE_TABLES}
    return {n: read_table(spark, root, n) for n in WAREHOUSE_TABLES if present[n]}


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows whose foreign ids have no parent row, per relation."""
    return foreign_key_report(_tables(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts in every warehouse column that must be filled."""
    return not_null_report(_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated values in warehouse columns that must be unique."""
    return unique_report(_tables(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Rows that break the warehouse's range rules."""
    return range_report(_tables(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every rule of every check in one shape: (check, table_name, rule, failures)."""
    present = readable_tables(spark, root)
    tables = _tables(spark, root, only_present=True)
    fk = foreign_key_report(tables).select(
        F.lit("foreign_key").alias("check"),
        F.split("relation", r"\.").getItem(0).alias("_child"),
        F.col("relation").alias("rule"),
        F.col("orphan_rows").alias("failures"),
    ).select("check", F.concat(F.lit("wh_"), "_child").alias("table_name"), "rule", "failures")
    nn = not_null_report(tables).select(
        F.lit("not_null").alias("check"), "table_name", F.col("column").alias("rule"), "failures"
    )
    un = unique_report(tables).select(
        F.lit("unique").alias("check"), "table_name", F.col("column").alias("rule"), "failures"
    )
    rg = range_report(tables).select(F.lit("range").alias("check"), "table_name", "rule", "failures")
    parts = [fk, nn, un, rg]
    missing = [n for n in WAREHOUSE_TABLES if not present[n]]
    if missing:
        parts.append(
            spark.createDataFrame([(m,) for m in missing], "table_name string").select(
                F.lit("table").alias("check"), "table_name", F.lit("present").alias("rule"),
                F.lit(1).cast("bigint").alias("failures"),
            )
        )
    return _union(parts)


class WarehouseCheckFailed(RuntimeError):
    """Raised after the report is written when any rule has failures."""


def warehouse_quality_report(
    spark: SparkSession, root: str, report_path: str | None = None, fail_on_violation: bool = False
) -> DataFrame:
    """Run all checks in one job, write the report, and return it read back.

    With ``fail_on_violation`` the run raises :class:`WarehouseCheckFailed`
    after writing the report if any rule has failures, so a scheduler marks
    the run failed while the report stays available.
    """
    from wardbook.session import scratch_path

    path = report_path or scratch_path(spark, "quality-report")
    quality_report(spark, root).write.mode("errorifexists").parquet(path)
    report = spark.read.parquet(path)
    if fail_on_violation:
        broken = report.where(F.col("failures") > 0).agg(F.count(F.lit(1))).collect()[0][0]
        if broken:
            raise WarehouseCheckFailed(f"{broken} warehouse rules have failures; report written to {path}")
    return report


def warehouse_quality_gate(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """The quality report that fails the run when any rule is broken."""
    return warehouse_quality_report(spark, root, report_path, fail_on_violation=True)


def natural_key_duplicates(patient: DataFrame) -> DataFrame:
    return (
        patient.groupBy("name", "age", "gender", "blood_type")
        .agg(F.count(F.lit(1)).alias("ids"), F.min("patient_id").alias("first_patient_id"))
        .where(F.col("ids") > 1)
    )


def patient_natural_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Patients stored under several ids with the same name, age, gender and blood type."""
    return natural_key_duplicates(read_table(spark, root, "wh_patient"))


def warehouse_smoke_test(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse test script as one job.

    Rows of (section, item, value, detail): each required table's presence,
    each table's row count, each foreign-key relation's orphan count with a
    sample, and the sample billing query (top condition and hospital pairs).
    """
    tables_df = check_required_tables(spark, root).select(
        F.lit("tables").alias("section"), F.col("table_name").alias("item"),
        F.col("present").cast("bigint").alias("value"), F.lit(None).cast("string").alias("detail"),
    )
    counts = table_row_counts(spark, root).select(
        F.lit("row_counts").alias("section"), F.col("table_name").alias("item"),
        F.col("row_count").alias("value"), F.lit(None).cast("string").alias("detail"),
    )
    tables = _tables(spark, root, only_present=True)
    orphans = foreign_key_report(tables).select(
        F.lit("orphans").alias("section"), F.col("relation").alias("item"),
        F.col("orphan_rows").alias("value"), F.array_join(F.col("sample").cast("array<string>"), ",").alias("detail"),
    )
    parts = [tables_df, counts, orphans]
    if all(t in tables for t in ("wh_admission", "wh_medical_condition", "wh_hospital")):
        sample = top_condition_hospital_pairs(
            tables["wh_admission"], tables["wh_medical_condition"], tables["wh_hospital"]
        ).select(
            F.lit("sample_query").alias("section"),
            F.concat_ws(" | ", "condition_name", "hospital_name").alias("item"),
            "total_admissions",
            F.col("total_billing").cast("string").alias("detail"),
        ).withColumnRenamed("total_admissions", "value")
        parts.append(sample)
    return _union(parts)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{rel}' AS relation, count(*) AS orphan_rows, count(DISTINCT v) AS orphan_ids,
       coalesce((SELECT list(x ORDER BY x) FROM (SELECT DISTINCT c2.{col} AS x FROM {child} c2
                 WHERE c2.{col} IS NOT NULL AND c2.{col} NOT IN (SELECT {pcol} FROM {parent})
                 ORDER BY x LIMIT 5)), []) AS sample
FROM (SELECT c.{col} AS v FROM {child} c
      WHERE {"c." + col + " IS NOT NULL AND " if nullable else ""}NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}))"""
    for rel, child, col, parent, pcol, nullable in FOREIGN_KEYS
)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}"
    for t in WAREHOUSE_TABLES
    for c in _columns(t)
    if c not in NULLABLE.get(t, set())
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column,
       (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))
         AS failures"""
    for t, c in UNIQUE_COLUMNS
)

CHECK_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{rule}' AS rule, count(*) FILTER (WHERE {failing}) AS failures FROM {t}"
    for t, rule, failing in RANGE_RULES
)

PATIENT_NATURAL_KEY_DUPLICATES_SQL = """
SELECT name, age, gender, blood_type, count(*) AS ids, min(patient_id) AS first_patient_id
FROM wh_patient GROUP BY name, age, gender, blood_type HAVING count(*) > 1
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in WAREHOUSE_TABLES
)

CHECK_REQUIRED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, true AS present" for t in WAREHOUSE_TABLES
)
