"""Analytical queries over the normalised warehouse.

Each query has a DataFrame-level function (tables in, result out) and a job
function ``(spark, warehouse_root)`` that reads the tables and calls it.
Every admission query first keeps one row per ``admission_id``, because one
load of the warehouse ran twice.  Where the result can be stated in plain SQL
a ``*_SQL`` constant holds that statement in DuckDB SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions import floor_days_between, month_start, ratio_half_up, round_half_up
from wardbook.operators.sequence import with_previous, within_gap
from wardbook.plans.common import distinct_admissions, money_sum, top_k
from wardbook.sources.warehouse import read_table, read_warehouse

READMISSION_DAYS = 30


# --------------------------------------------------------------------------
# Readmissions within 30 days (the flagship query)
# --------------------------------------------------------------------------


def flag_readmissions(admission: DataFrame, max_days: int = READMISSION_DAYS) -> DataFrame:
    """One row per distinct admission with ``prev_ts`` and ``is_readmission``.

    The previous admission is the patient's admission just before this one by
    (date_of_admission, admission_id), at any hospital; a readmission is one at
    most ``max_days`` x 24 hours after it.
    """
    prev = with_previous(admission, "patient_id", "date_of_admission", "admission_id")
    return prev.withColumn("is_readmission", within_gap("prev_ts", "date_of_admission", max_days))


def find_readmissions(admission: DataFrame, patient: DataFrame, max_days: int = READMISSION_DAYS) -> DataFrame:
    adm = admission.select("admission_id", "patient_id", "date_of_admission")
    flagged = flag_readmissions(adm, max_days).where("is_readmission")
    names = patient.select("patient_id", F.col("name").alias("patient_name"))
    return flagged.join(names, "patient_id", "inner").select(
        "patient_id",
        "patient_name",
        "admission_id",
        "date_of_admission",
        F.col("prev_ts").alias("previous_admission_date"),
        floor_days_between("prev_ts", "date_of_admission").alias("days_since_last_admission"),
    )


def readmissions_30d(spark: SparkSession, root: str) -> DataFrame:
    """Admissions at most 30 days after the same patient's previous admission."""
    return find_readmissions(read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_patient"))


READMISSIONS_30D_SQL = """
WITH a AS (SELECT DISTINCT admission_id, patient_id, date_of_admission FROM wh_admission),
l AS (
  SELECT *, lag(date_of_admission) OVER (
    PARTITION BY patient_id ORDER BY date_of_admission, admission_id) AS prev
  FROM a)
SELECT l.patient_id, p.name AS patient_name, l.admission_id, l.date_of_admission,
       l.prev AS previous_admission_date,
       CAST(floor((epoch_us(l.date_of_admission) - epoch_us(l.prev)) / 86400000000.0) AS INTEGER)
         AS days_since_last_admission
FROM l JOIN wh_patient p ON p.patient_id = l.patient_id
WHERE l.prev IS NOT NULL
  AND epoch_us(l.date_of_admission) - epoch_us(l.prev) <= 30 * 86400000000
"""


# --------------------------------------------------------------------------
# Hospital revenue ranking
# --------------------------------------------------------------------------


def rank_hospitals_by_revenue(admission: DataFrame, hospital: DataFrame) -> DataFrame:
    adm = distinct_admissions(admission, ["hospital_id", "billing_amount"])
    per_hospital = (
        adm.join(hospital, "hospital_id", "inner")
        .groupBy("hospital_name")
        .agg(F.count(F.lit(1)).alias("total_admissions"), money_sum("billing_amount").alias("total_revenue"))
    )
    # One row per hospital: the unpartitioned rank window sees only the
    # aggregated rows, never admissions.
    return per_hospital.select(
        "hospital_name",
        "total_admissions",
        "total_revenue",
        round_half_up(F.col("total_revenue"), F.col("total_admissions")).alias("avg_bill_per_admission"),
        F.rank().over(Window.orderBy(F.desc("total_revenue"))).cast("int").alias("revenue_rank"),
    )


def hospital_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Hospitals ranked by total revenue, with admission counts and average bill."""
    return rank_hospitals_by_revenue(read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_hospital"))


HOSPITAL_REVENUE_RANK_SQL = """
WITH a AS (SELECT DISTINCT admission_id, hospital_id, billing_amount FROM wh_admission),
g AS (
  SELECT h.hospital_name, count(*) AS total_admissions,
         CAST(sum(a.billing_amount) AS DECIMAL(22,2)) AS total_revenue
  FROM a JOIN wh_hospital h ON h.hospital_id = a.hospital_id
  GROUP BY h.hospital_name)
SELECT hospital_name, total_admissions, total_revenue,
       CAST(round(total_revenue / CAST(total_admissions AS DECIMAL(20,0)), 2) AS DOUBLE)
         AS avg_bill_per_admission,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
FROM g
"""


# --------------------------------------------------------------------------
# Test results by condition
# --------------------------------------------------------------------------


def summarize_test_results(test_result: DataFrame, admission: DataFrame, condition: DataFrame) -> DataFrame:
    adm = distinct_admissions(admission, ["condition_id"])
    r = F.col("test_result")
    joined = (
        test_result.select("admission_id", "test_result")
        .join(adm, "admission_id", "inner")
        .join(condition, "condition_id", "inner")
    )
    counts = joined.groupBy("condition_name").agg(
        F.count(F.lit(1)).alias("total_tests"),
        F.count_if(r == "Normal").alias("normal_count"),
        F.count_if(r == "Abnormal").alias("abnormal_count"),
        F.count_if(r == "Inconclusive").alias("inconclusive_count"),
    )
    return counts.withColumn(
        "abnormal_rate_percent", ratio_half_up(F.col("abnormal_count"), F.col("total_tests"))
    )


def test_results_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Test-result counts per condition, with the share of abnormal results."""
    wh = read_warehouse(spark, root)
    return summarize_test_results(wh.test_result, wh.admission, wh.medical_condition)


TEST_RESULTS_BY_CONDITION_SQL = """
WITH a AS (SELECT DISTINCT admission_id, condition_id FROM wh_admission),
j AS (
  SELECT c.condition_name, t.test_result
  FROM wh_test_result t
  JOIN a ON a.admission_id = t.admission_id
  JOIN wh_medical_condition c ON c.condition_id = a.condition_id),
g AS (
  SELECT condition_name, count(*) AS total_tests,
         count(*) FILTER (WHERE test_result = 'Normal') AS normal_count,
         count(*) FILTER (WHERE test_result = 'Abnormal') AS abnormal_count,
         count(*) FILTER (WHERE test_result = 'Inconclusive') AS inconclusive_count
  FROM j GROUP BY condition_name)
SELECT condition_name, total_tests, normal_count, abnormal_count, inconclusive_count,
       CAST((2 * 10000 * CAST(abnormal_count AS HUGEINT) + total_tests) // (2 * total_tests) AS DOUBLE) / 100
         AS abnormal_rate_percent
FROM g
"""


# --------------------------------------------------------------------------
# Insurers whose average bill is above the overall average
# --------------------------------------------------------------------------


def find_insurers_above_average(admission: DataFrame, insurer: DataFrame) -> DataFrame:
    adm = distinct_admissions(admission, ["insurance_id", "billing_amount"])
    per_insurer = (
        adm.join(insurer, "insurance_id", "inner")
        .groupBy("provider_name")
        .agg(F.count(F.lit(1)).alias("total_admissions"), F.sum("billing_amount").alias("_sum"))
    )
    # The overall average covers every admission, with or without an insurer row.
    overall = adm.agg(F.count(F.lit(1)).alias("_all_n"), F.sum("billing_amount").alias("_all_sum"))
    # Exact comparison of means by cross-multiplying integer-valued decimals.
    above = (F.col("_sum").cast("decimal(38,2)") * F.col("_all_n")) > (
        F.col("_all_sum").cast("decimal(38,2)") * F.col("total_admissions")
    )
    # ``overall`` is one row, so this join is a broadcast nested loop of size 1.
    return (
        per_insurer.crossJoin(F.broadcast(overall))
        .where(above)
        .select(
            "provider_name",
            "total_admissions",
            round_half_up(F.col("_sum"), F.col("total_admissions")).alias("avg_bill"),
            round_half_up(F.col("_all_sum"), F.col("_all_n")).alias("overall_avg_across_all_providers"),
        )
    )


def insurers_above_average(spark: SparkSession, root: str) -> DataFrame:
    """Insurers whose average bill is strictly above the average over all admissions."""
    return find_insurers_above_average(
        read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_insurance_provider")
    )


INSURERS_ABOVE_AVERAGE_SQL = """
WITH a AS (SELECT DISTINCT admission_id, insurance_id, billing_amount FROM wh_admission),
o AS (SELECT count(*) AS n, sum(billing_amount) AS s FROM a),
g AS (
  SELECT i.provider_name, count(*) AS total_admissions, sum(a.billing_amount) AS s
  FROM a JOIN wh_insurance_provider i ON i.insurance_id = a.insurance_id
  GROUP BY i.provider_name)
SELECT g.provider_name, g.total_admissions,
       CAST(round(g.s / CAST(g.total_admissions AS DECIMAL(20,0)), 2) AS DOUBLE) AS avg_bill,
       CAST(round(o.s / CAST(o.n AS DECIMAL(20,0)), 2) AS DOUBLE) AS overall_avg_across_all_providers
FROM g CROSS JOIN o
WHERE g.s * o.n > o.s * g.total_admissions
"""


# --------------------------------------------------------------------------
# Top condition and hospital pairs by billing
# --------------------------------------------------------------------------


def top_condition_hospital_pairs(
    admission: DataFrame, condition: DataFrame, hospital: DataFrame, n: int = 10
) -> DataFrame:
    adm = distinct_admissions(admission, ["condition_id", "hospital_id", "billing_amount"])
    pairs = (
        adm.join(condition, "condition_id", "inner")
        .join(hospital, "hospital_id", "inner")
        .groupBy("condition_name", "hospital_name")
        .agg(F.count(F.lit(1)).alias("total_admissions"), money_sum("billing_amount").alias("total_billing"))
        .withColumn("avg_billing", round_half_up(F.col("total_billing"), F.col("total_admissions")))
    )
    return top_k(pairs, n, [F.desc("total_billing"), F.asc("condition_name"), F.asc("hospital_name")])


def top_condition_hospital_billing(spark: SparkSession, root: str) -> DataFrame:
    """The ten (condition, hospital) pairs with the largest total billing."""
    wh = read_warehouse(spark, root)
    return top_condition_hospital_pairs(wh.admission, wh.medical_condition, wh.hospital)


TOP_CONDITION_HOSPITAL_BILLING_SQL = """
WITH a AS (SELECT DISTINCT admission_id, condition_id, hospital_id, billing_amount FROM wh_admission)
SELECT c.condition_name, h.hospital_name, count(*) AS total_admissions,
       CAST(sum(a.billing_amount) AS DECIMAL(22,2)) AS total_billing,
       CAST(round(sum(a.billing_amount) / CAST(count(*) AS DECIMAL(20,0)), 2) AS DOUBLE) AS avg_billing
FROM a
JOIN wh_medical_condition c ON c.condition_id = a.condition_id
JOIN wh_hospital h ON h.hospital_id = a.hospital_id
GROUP BY c.condition_name, h.hospital_name
ORDER BY total_billing DESC, condition_name, hospital_name
LIMIT 10
"""


# --------------------------------------------------------------------------
# Monthly and per-entity roll-ups
# --------------------------------------------------------------------------


def billing_by_month_and_hospital(admission: DataFrame, hospital: DataFrame) -> DataFrame:
    adm = distinct_admissions(admission, ["hospital_id", "date_of_admission", "billing_amount"])
    return (
        adm.join(hospital, "hospital_id", "inner")
        .groupBy(month_start("date_of_admission").alias("month"), "hospital_name")
        .agg(money_sum("billing_amount").alias("total_billing"))
    )


def monthly_hospital_billing(spark: SparkSession, root: str) -> DataFrame:
    """Total billing per hospital per calendar month."""
    return billing_by_month_and_hospital(read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_hospital"))


MONTHLY_HOSPITAL_BILLING_SQL = """
WITH a AS (SELECT DISTINCT admission_id, hospital_id, date_of_admission, billing_amount FROM wh_admission)
SELECT CAST(date_trunc('month', timezone('UTC', a.date_of_admission)) AS DATE) AS month, h.hospital_name,
       CAST(sum(a.billing_amount) AS DECIMAL(22,2)) AS total_billing
FROM a JOIN wh_hospital h ON h.hospital_id = a.hospital_id
GROUP BY 1, 2
"""


def stay_trend_by_month(admission: DataFrame) -> DataFrame:
    adm = distinct_admissions(admission, ["date_of_admission", "discharge_date"])
    return adm.groupBy(month_start("date_of_admission").alias("month")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.avg(floor_days_between("date_of_admission", "discharge_date")).alias("avg_los"),
    )


def length_of_stay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Admissions and average length of stay per calendar month."""
    return stay_trend_by_month(read_table(spark, root, "wh_admission"))


LENGTH_OF_STAY_TREND_SQL = """
WITH a AS (SELECT DISTINCT admission_id, date_of_admission, discharge_date FROM wh_admission)
SELECT CAST(date_trunc('month', timezone('UTC', date_of_admission)) AS DATE) AS month,
       count(*) AS admissions,
       avg(floor((epoch_us(discharge_date) - epoch_us(date_of_admission)) / 86400000000.0)) AS avg_los
FROM a GROUP BY 1
"""


def distinct_patients_by_condition(admission: DataFrame, condition: DataFrame) -> DataFrame:
    # Distinct (condition_id, patient_id) pairs first: copies and repeat visits
    # collapse map-side before the small join.
    pairs = admission.select("condition_id", "patient_id").distinct()
    return (
        pairs.join(condition, "condition_id", "inner")
        .groupBy("condition_name")
        .agg(F.count_distinct("patient_id").alias("patients"))
    )


def patients_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients per medical condition."""
    return distinct_patients_by_condition(
        read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_medical_condition")
    )


PATIENTS_BY_CONDITION_SQL = """
SELECT c.condition_name, count(DISTINCT a.patient_id) AS patients
FROM wh_admission a JOIN wh_medical_condition c ON c.condition_id = a.condition_id
GROUP BY c.condition_name
"""


def usage_by_insurer(admission: DataFrame, insurer: DataFrame) -> DataFrame:
    adm = distinct_admissions(admission, ["insurance_id", "patient_id", "billing_amount"])
    return (
        adm.join(insurer, "insurance_id", "inner")
        .groupBy("provider_name")
        .agg(
            F.count(F.lit(1)).alias("admissions"),
            F.count_distinct("patient_id").alias("patients"),
            money_sum("billing_amount").alias("total_billing"),
        )
    )


def insurance_usage(spark: SparkSession, root: str) -> DataFrame:
    """Admissions, distinct patients and total billing per insurer."""
    return usage_by_insurer(read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_insurance_provider"))


INSURANCE_USAGE_SQL = """
WITH a AS (SELECT DISTINCT admission_id, insurance_id, patient_id, billing_amount FROM wh_admission)
SELECT i.provider_name, count(*) AS admissions, count(DISTINCT a.patient_id) AS patients,
       CAST(sum(a.billing_amount) AS DECIMAL(22,2)) AS total_billing
FROM a JOIN wh_insurance_provider i ON i.insurance_id = a.insurance_id
GROUP BY i.provider_name
"""


def readmission_rate_by_month(admission: DataFrame, hospital: DataFrame) -> DataFrame:
    adm = admission.select("admission_id", "patient_id", "hospital_id", "date_of_admission")
    flagged = flag_readmissions(adm)
    return (
        flagged.join(hospital, "hospital_id", "inner")
        .groupBy(month_start("date_of_admission").alias("month"), "hospital_name")
        .agg(F.count(F.lit(1)).alias("admissions"), F.count_if("is_readmission").alias("readmissions"))
        .withColumn("rate", F.col("readmissions") / F.col("admissions"))
    )


def monthly_readmission_rate(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Readmission rate per hospital per month, credited to the readmitting hospital.

    The result is saved as a Parquet table for dashboards (at ``table_path``,
    or a fresh folder under the shared checkpoint folder) and read back.
    """
    from wardbook.session import scratch_path

    result = readmission_rate_by_month(read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_hospital"))
    path = table_path or scratch_path(spark, "monthly_readmission_rate")
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


MONTHLY_READMISSION_RATE_SQL = """
WITH a AS (SELECT DISTINCT admission_id, patient_id, hospital_id, date_of_admission FROM wh_admission),
l AS (
  SELECT *, lag(date_of_admission) OVER (
    PARTITION BY patient_id ORDER BY date_of_admission, admission_id) AS prev
  FROM a),
f AS (
  SELECT *, coalesce(epoch_us(date_of_admission) - epoch_us(prev) <= 30 * 86400000000, false) AS re
  FROM l)
SELECT CAST(date_trunc('month', timezone('UTC', f.date_of_admission)) AS DATE) AS month, h.hospital_name,
       count(*) AS admissions, count(*) FILTER (WHERE re) AS readmissions,
       count(*) FILTER (WHERE re) / count(*) AS rate
FROM f JOIN wh_hospital h ON h.hospital_id = f.hospital_id
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Episodes and per-patient history
# --------------------------------------------------------------------------


def group_episodes(admission: DataFrame, max_days: int = READMISSION_DAYS) -> DataFrame:
    """One row per episode: stays of a patient that follow each other within ``max_days``."""
    from wardbook.operators.sequence import with_episode

    adm = admission.select("admission_id", "patient_id", "date_of_admission", "billing_amount")
    ep = with_episode(adm, "patient_id", "date_of_admission", "admission_id", max_days)
    # Partial aggregation combines each episode map-side, even for a frequent patient.
    return ep.groupBy("patient_id", F.col("episode_id").alias("first_admission_id")).agg(
        F.min("date_of_admission").alias("first_admission"),
        F.max("date_of_admission").alias("last_admission"),
        F.count(F.lit(1)).alias("admissions"),
        money_sum("billing_amount").alias("total_billing"),
    )


def readmission_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's admissions grouped into episodes of stays within 30 days of each other."""
    return group_episodes(read_table(spark, root, "wh_admission"))


READMISSION_EPISODES_SQL = """
WITH a AS (SELECT DISTINCT admission_id, patient_id, date_of_admission, billing_amount FROM wh_admission),
l AS (
  SELECT *, lag(date_of_admission) OVER (
    PARTITION BY patient_id ORDER BY date_of_admission, admission_id) AS prev
  FROM a),
s AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(date_of_admission) - epoch_us(prev) > 30 * 86400000000
                 THEN 1 ELSE 0 END AS is_start
  FROM l),
e AS (
  SELECT *, sum(is_start) OVER (PARTITION BY patient_id ORDER BY date_of_admission, admission_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM s)
SELECT patient_id, arg_min(admission_id, (date_of_admission, admission_id)) AS first_admission_id,
       min(date_of_admission) AS first_admission, max(date_of_admission) AS last_admission,
       count(*) AS admissions, CAST(sum(billing_amount) AS DECIMAL(22,2)) AS total_billing
FROM e GROUP BY patient_id, ep
"""


def summarize_patient_history(admission: DataFrame, patient: DataFrame, max_days: int = READMISSION_DAYS) -> DataFrame:
    adm = admission.select("admission_id", "patient_id", "date_of_admission", "discharge_date", "billing_amount")
    flagged = flag_readmissions(adm, max_days)
    per_patient = flagged.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.min("date_of_admission").alias("first_admission"),
        F.max("date_of_admission").alias("last_admission"),
        money_sum("billing_amount").alias("total_billing"),
        F.count_if("is_readmission").alias("readmissions"),
        F.avg(floor_days_between("date_of_admission", "discharge_date")).alias("avg_los"),
    )
    return per_patient.join(patient.select("patient_id", "name"), "patient_id", "inner").select(
        "patient_id", "name", "admissions", "first_admission", "last_admission", "total_billing", "readmissions", "avg_los"
    )


def patient_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: admissions, first and last dates, spending, readmissions and average stay."""
    return summarize_patient_history(read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_patient"))


PATIENT_HISTORY_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT admission_id, patient_id, date_of_admission, discharge_date, billing_amount
           FROM wh_admission),
l AS (
  SELECT *, lag(date_of_admission) OVER (
    PARTITION BY patient_id ORDER BY date_of_admission, admission_id) AS prev
  FROM a)
SELECT l.patient_id, p.name, count(*) AS admissions, min(date_of_admission) AS first_admission,
       max(date_of_admission) AS last_admission, CAST(sum(billing_amount) AS DECIMAL(22,2)) AS total_billing,
       count(*) FILTER (WHERE epoch_us(date_of_admission) - epoch_us(prev) <= 30 * 86400000000) AS readmissions,
       avg(floor((epoch_us(discharge_date) - epoch_us(date_of_admission)) / 86400000000.0)) AS avg_los
FROM l JOIN wh_patient p ON p.patient_id = l.patient_id
GROUP BY l.patient_id, p.name
"""


# --------------------------------------------------------------------------
# Estimates for very large warehouses
# --------------------------------------------------------------------------


def estimate_patients_by_hospital(admission: DataFrame, hospital: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact admissions and a HyperLogLog++ estimate of distinct patients per hospital.

    The sketch is merged map-side, so a hot hospital costs one small register
    array per task instead of its set of patient ids.
    """
    named = admission.select("admission_id", "patient_id", "hospital_id").join(hospital, "hospital_id", "inner")
    # Apart, because Spark would build a sketch per admission next to an exact distinct count.
    admissions = named.groupBy("hospital_name").agg(F.count_distinct("admission_id").alias("admissions"))
    patients = named.groupBy("hospital_name").agg(
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_estimate")
    )
    return admissions.join(patients, "hospital_name")


def approx_distinct_patients_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients per hospital, estimated cheaply, with exact admission counts."""
    return estimate_patients_by_hospital(read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_hospital"))


def estimate_billing_quartiles(admission: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of bills per admission type from a mergeable quantile sketch.

    ``percentile_approx`` returns bills that occur in the data, with a rank
    error of at most n / ``accuracy``.
    """
    adm = distinct_admissions(admission, ["admission_type", "billing_amount"]).where(
        F.col("billing_amount").isNotNull()
    )
    q = F.percentile_approx(F.col("billing_amount").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return adm.groupBy("admission_type").agg(F.count(F.lit(1)).alias("bills"), q.alias("_q")).select(
        "admission_type",
        "bills",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def approx_billing_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Billing quartiles per admission type within a 1% rank error."""
    return estimate_billing_quartiles(read_table(spark, root, "wh_admission"))


def busiest_doctors(admission: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` doctors with the most distinct admissions, in one scan.

    Counting distinct admission ids per doctor needs no separate dedup pass:
    Spark's two-level aggregate drops copies map-side and ships only distinct
    (doctor, admission) pairs, then the top ``n`` is taken from the small
    per-doctor table.  The counts are exact, so they meet any error bound.
    """
    per_doctor = admission.groupBy("doctor_id").agg(F.count_distinct("admission_id").alias("admissions_estimate"))
    return top_k(per_doctor, n, [F.desc("admissions_estimate"), F.asc("doctor_id")])


def approx_top_doctors(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest doctors by admissions."""
    return busiest_doctors(read_table(spark, root, "wh_admission"))


# --------------------------------------------------------------------------
# Readmission rate by condition
# --------------------------------------------------------------------------


def readmission_rate_by_condition_of(admission: DataFrame, condition: DataFrame) -> DataFrame:
    """Per condition and admission type: admissions, 30-day readmissions and their rate.

    A readmission is credited to the condition and type of the readmitting
    admission; the previous admission may be for anything.
    """
    adm = admission.select("admission_id", "patient_id", "condition_id", "admission_type", "date_of_admission")
    flagged = flag_readmissions(adm)
    return (
        flagged.join(condition, "condition_id", "inner")
        .groupBy("condition_name", "admission_type")
        .agg(F.count(F.lit(1)).alias("admissions"), F.count_if("is_readmission").alias("readmissions"))
        .withColumn("rate", F.col("readmissions") / F.col("admissions"))
    )


def readmission_rate_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmission rate per medical condition and admission type."""
    return readmission_rate_by_condition_of(
        read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_medical_condition")
    )


READMISSION_RATE_BY_CONDITION_SQL = """
WITH a AS (SELECT DISTINCT admission_id, patient_id, condition_id, admission_type, date_of_admission
           FROM wh_admission),
l AS (
  SELECT *, lag(date_of_admission) OVER (
    PARTITION BY patient_id ORDER BY date_of_admission, admission_id) AS prev
  FROM a),
f AS (SELECT *, coalesce(epoch_us(date_of_admission) - epoch_us(prev) <= 30 * 86400000000, false) AS re FROM l)
SELECT c.condition_name, f.admission_type, count(*) AS admissions, count(*) FILTER (WHERE re) AS readmissions,
       count(*) FILTER (WHERE re) / count(*) AS rate
FROM f JOIN wh_medical_condition c ON c.condition_id = f.condition_id
GROUP BY 1, 2
"""
