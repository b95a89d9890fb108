"""How hospitals, doctors and insurers do over time, and what admissions look like.

Like :mod:`wardbook.plans.analytics`, each question has a function over tables
and a job ``(spark, warehouse_root)``.  Days and months are UTC calendar ones.
``*_SQL`` constants hold the same questions in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions import floor_days_between, month_start
from wardbook.operators.sequence import within_gap
from wardbook.plans.analytics import READMISSION_DAYS
from wardbook.plans.common import distinct_admissions, money_sum
from wardbook.sources.warehouse import read_table

# --------------------------------------------------------------------------
# Workload of doctors
# --------------------------------------------------------------------------


def workload_by_doctor(admission: DataFrame, doctor: DataFrame) -> DataFrame:
    adm = distinct_admissions(admission, ["doctor_id", "patient_id", "date_of_admission", "discharge_date"])
    return (
        adm.groupBy("doctor_id", month_start("date_of_admission").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("admissions"),
            F.count_distinct("patient_id").alias("patients"),
            F.avg(floor_days_between("date_of_admission", "discharge_date")).alias("avg_stay"),
        )
        .join(doctor, "doctor_id")
        .select("doctor_id", "doctor_name", "month", "admissions", "patients", "avg_stay")
    )


def doctor_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    """Admissions, distinct patients and average stay per doctor and month."""
    return workload_by_doctor(read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_doctor"))


DOCTOR_MONTHLY_WORKLOAD_SQL = """
WITH a AS (SELECT DISTINCT admission_id, doctor_id, patient_id, date_of_admission, discharge_date FROM wh_admission)
SELECT d.doctor_id, d.doctor_name, CAST(date_trunc('month', a.date_of_admission) AS DATE) AS month,
       count(*) AS admissions, count(DISTINCT a.patient_id) AS patients,
       avg(floor((epoch_us(a.discharge_date) - epoch_us(a.date_of_admission)) / 86400000000.0)) AS avg_stay
FROM a JOIN wh_doctor d ON d.doctor_id = a.doctor_id
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Occupancy of hospitals
# --------------------------------------------------------------------------


def census(admission: DataFrame, hospital: DataFrame) -> DataFrame:
    """Arrivals, departures and overnight stays per hospital and day.

    Admissions shrink to one row per hospital and day with an arrival or a
    departure before the running total, which also covers the days between.
    """
    stays = distinct_admissions(admission, ["hospital_id", "date_of_admission", "discharge_date"]).where(
        "discharge_date >= date_of_admission"
    )
    moves = stays.select(
        "hospital_id",
        F.inline(
            F.array(
                F.struct(F.to_date("date_of_admission").alias("date"), F.lit(1).alias("came"), F.lit(0).alias("went")),
                F.struct(F.to_date("discharge_date").alias("date"), F.lit(0).alias("came"), F.lit(1).alias("went")),
            )
        ),
    )
    in_order = Window.partitionBy("hospital_id").orderBy("date")
    busy = (
        moves.groupBy("hospital_id", "date")
        .agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
        .withColumn("overnight", F.sum(F.col("came") - F.col("went")).over(in_order))
        .withColumn("until", F.lead("date").over(in_order))
    )
    last = F.when(F.col("overnight") > 0, F.date_sub("until", 1)).otherwise(F.col("date"))
    here = F.col("day") == F.col("date")
    return (
        busy.withColumn("day", F.explode(F.sequence("date", last)))
        .join(hospital, "hospital_id")
        .select(
            "hospital_id",
            "hospital_name",
            F.col("day").alias("date"),
            F.when(here, F.col("came")).otherwise(0).alias("admitted"),
            F.when(here, F.col("went")).otherwise(0).alias("discharged"),
            "overnight",
        )
    )


def hospital_daily_census(spark: SparkSession, root: str) -> DataFrame:
    """Patients admitted, discharged and staying overnight per hospital and day."""
    return census(read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_hospital"))


HOSPITAL_DAILY_CENSUS_SQL = """
WITH a AS (
  SELECT DISTINCT admission_id, hospital_id, CAST(date_of_admission AS DATE) AS b, CAST(discharge_date AS DATE) AS e
  FROM wh_admission WHERE discharge_date >= date_of_admission),
days AS (
  SELECT admission_id, hospital_id, b, e, CAST(unnest(generate_series(b, e, INTERVAL 1 DAY)) AS DATE) AS date FROM a)
SELECT h.hospital_id, h.hospital_name, d.date,
       count(*) FILTER (d.date = d.b) AS admitted,
       count(*) FILTER (d.date = d.e) AS discharged,
       count(*) FILTER (d.date < d.e) AS overnight
FROM days d JOIN wh_hospital h ON h.hospital_id = d.hospital_id
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Unusual stays
# --------------------------------------------------------------------------


def stay_outliers(admission: DataFrame, hospital: DataFrame, condition: DataFrame) -> DataFrame:
    """Admissions whose stay lies beyond the box-plot whiskers of their hospital and condition.

    Quartiles come from the number of admissions per length of stay, so no
    group's admissions are gathered.
    """
    group = ["hospital_id", "condition_id"]
    stays = (
        distinct_admissions(admission, [*group, "date_of_admission", "discharge_date"])
        .where("discharge_date IS NOT NULL")
        .select("admission_id", *group, floor_days_between("date_of_admission", "discharge_date").alias("stay_days"))
    )
    whole = Window.partitionBy(*group)
    lengths = (
        stays.groupBy(*group, "stay_days")
        .count()
        .withColumn("upto", F.sum("count").over(whole.orderBy("stay_days")))
        .withColumn("n", F.sum("count").over(whole))
    )

    def quartile(p: float) -> Column:
        spot = (F.col("n") - 1) * F.lit(p)
        low, high = (F.min(F.when(F.col("upto") > at, F.col("stay_days"))).over(whole) for at in (F.floor(spot), F.ceil(spot)))
        return low + (high - low) * (spot - F.floor(spot))

    reach = 1.5 * (F.col("q3") - F.col("q1"))
    whiskers = (
        lengths.select(*group, "stay_days", quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
        .groupBy(*group)
        .agg(
            F.min(F.when(F.col("stay_days") >= F.col("q1") - reach, F.col("stay_days"))).alias("lower_whisker"),
            F.max(F.when(F.col("stay_days") <= F.col("q3") + reach, F.col("stay_days"))).alias("upper_whisker"),
        )
    )
    return (
        stays.join(whiskers, group)
        .where("stay_days < lower_whisker OR stay_days > upper_whisker")
        .join(hospital, "hospital_id")
        .join(condition, "condition_id")
        .select(
            "admission_id",
            "hospital_id",
            "hospital_name",
            "condition_id",
            "condition_name",
            "stay_days",
            "lower_whisker",
            "upper_whisker",
        )
    )


def hospital_stay_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Admissions with an unusually short or long stay for their hospital and condition."""
    return stay_outliers(
        read_table(spark, root, "wh_admission"),
        read_table(spark, root, "wh_hospital"),
        read_table(spark, root, "wh_medical_condition"),
    )


HOSPITAL_STAY_OUTLIERS_SQL = """
WITH a AS (
  SELECT DISTINCT admission_id, hospital_id, condition_id,
         CAST(floor((epoch_us(discharge_date) - epoch_us(date_of_admission)) / 86400000000.0) AS INTEGER) AS stay_days
  FROM wh_admission WHERE discharge_date IS NOT NULL),
q AS (
  SELECT hospital_id, condition_id, quantile_cont(stay_days, 0.25) AS q1, quantile_cont(stay_days, 0.75) AS q3
  FROM a GROUP BY ALL),
w AS (
  SELECT hospital_id, condition_id,
         min(stay_days) FILTER (stay_days >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(stay_days) FILTER (stay_days <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM a JOIN q USING (hospital_id, condition_id) GROUP BY ALL)
SELECT admission_id, hospital_id, hospital_name, condition_id, condition_name, stay_days, lower_whisker, upper_whisker
FROM a JOIN w USING (hospital_id, condition_id) JOIN wh_hospital USING (hospital_id)
JOIN wh_medical_condition USING (condition_id)
WHERE stay_days < lower_whisker OR stay_days > upper_whisker
"""


# --------------------------------------------------------------------------
# Billing of insurers
# --------------------------------------------------------------------------


def billing_trend(admission: DataFrame, insurer: DataFrame) -> DataFrame:
    """Billing per insurer name and month, without gaps, and its change from the month before."""
    in_order = Window.partitionBy("provider_name").orderBy("month")
    billed = (
        distinct_admissions(admission, ["insurance_id", "date_of_admission", "billing_amount"])
        .join(insurer, "insurance_id")
        .groupBy("provider_name", month_start("date_of_admission").alias("month"))
        .agg(money_sum("billing_amount").alias("total"))
        .withColumn("until", F.coalesce(F.add_months(F.lead("month").over(in_order), -1), "month"))
    )
    every_month = billed.select(
        "provider_name", "total", F.posexplode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("gap", "month")
    ).select(
        "provider_name",
        "month",
        F.when(F.col("gap") == 0, F.col("total")).otherwise(F.lit(0)).cast("decimal(22,2)").alias("total_billing"),
    )
    change = F.col("total_billing") - F.lag("total_billing").over(in_order)
    return every_month.withColumn("change", change.cast("decimal(22,2)"))


def insurer_billing_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly billing per insurer with the change from the previous month."""
    return billing_trend(read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_insurance_provider"))


INSURER_BILLING_TREND_SQL = """
WITH a AS (SELECT DISTINCT admission_id, insurance_id, date_of_admission, billing_amount FROM wh_admission),
b AS (
  SELECT provider_name, CAST(date_trunc('month', date_of_admission) AS DATE) AS month, sum(billing_amount) AS total
  FROM a JOIN wh_insurance_provider USING (insurance_id) GROUP BY ALL),
m AS (
  SELECT provider_name, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM b GROUP BY provider_name),
t AS (
  SELECT m.provider_name, m.month, CAST(coalesce(b.total, 0) AS DECIMAL(22,2)) AS total_billing
  FROM m LEFT JOIN b ON b.provider_name = m.provider_name AND b.month = m.month)
SELECT *, total_billing - lag(total_billing) OVER (PARTITION BY provider_name ORDER BY month) AS change FROM t
"""


# --------------------------------------------------------------------------
# Return of patients over time
# --------------------------------------------------------------------------


def return_curve(admission: DataFrame, condition: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per condition, of the share of patients back after each number of days.

    An admission without a next one counts as followed up to the latest admission date.
    """
    adm = distinct_admissions(admission, ["patient_id", "condition_id", "date_of_admission"])
    latest = admission.agg(F.max("date_of_admission").alias("latest"))
    following = F.lead("date_of_admission").over(Window.partitionBy("patient_id").orderBy("date_of_admission", "admission_id"))
    followed = (
        adm.withColumn("next", following)
        .crossJoin(F.broadcast(latest))
        .withColumn("end", F.coalesce("next", "latest"))
        .groupBy("condition_id", floor_days_between("date_of_admission", "end").alias("day"))
        .agg(F.count(F.lit(1)).alias("ended"), F.count("next").alias("returned"))
    )
    per_day = (
        followed.join(condition, "condition_id")
        .groupBy("condition_name", "day")
        .agg(F.sum("ended").alias("ended"), F.sum("returned").alias("readmitted"))
    )
    by_condition = Window.partitionBy("condition_name")
    return (
        per_day.withColumn("at_risk", F.sum("ended").over(by_condition.orderBy(F.desc("day"))))
        .withColumn("share_readmitted", 1 - F.product(1 - F.col("readmitted") / F.col("at_risk")).over(by_condition.orderBy("day")))
        .where("readmitted > 0")
        .select("condition_name", "day", "at_risk", "readmitted", "share_readmitted")
    )


def readmission_curve(spark: SparkSession, root: str) -> DataFrame:
    """How the share of readmitted patients grows with the days since admission, per condition."""
    return return_curve(read_table(spark, root, "wh_admission"), read_table(spark, root, "wh_medical_condition"))


READMISSION_CURVE_SQL = """
WITH a AS (SELECT DISTINCT admission_id, patient_id, condition_id, date_of_admission AS t FROM wh_admission),
n AS (SELECT *, lead(t) OVER (PARTITION BY patient_id ORDER BY t, admission_id) AS nxt, max(t) OVER () AS latest FROM a),
f AS (
  SELECT condition_name, nxt IS NOT NULL AS back,
         CAST(floor((epoch_us(coalesce(nxt, latest)) - epoch_us(t)) / 86400000000.0) AS INTEGER) AS day
  FROM n JOIN wh_medical_condition USING (condition_id)),
d AS (SELECT condition_name, day, count(*) AS ended, count(*) FILTER (back) AS readmitted FROM f GROUP BY ALL),
r AS (SELECT *, sum(ended) OVER (PARTITION BY condition_name ORDER BY day DESC) AS at_risk FROM d)
SELECT condition_name, day, CAST(at_risk AS BIGINT) AS at_risk, readmitted,
       1 - product(1 - readmitted / at_risk) OVER (PARTITION BY condition_name ORDER BY day) AS share_readmitted
FROM r QUALIFY readmitted > 0
"""


# --------------------------------------------------------------------------
# What is known when an admission begins
# --------------------------------------------------------------------------


def describe_admissions(admission: DataFrame, max_days: int = READMISSION_DAYS) -> DataFrame:
    """Each admission with its patient's history at its start, and whether a readmission followed.

    A stay that ended by then counts as finished.  Every stay gives up to two
    events, its start and its end, and one running pass per patient over them
    gathers what each start may know.  A stay that ends no later than it began
    is known only to starts after its own.  ``readmitted`` is null where the
    table ends before ``max_days`` have passed.
    """
    start, end = F.col("date_of_admission"), F.col("discharge_date")
    cols = ["admission_id", "patient_id", "date_of_admission", "discharge_date", "billing_amount"]
    patient = Window.partitionBy("patient_id")
    # Copies share their patient, so one shuffle serves the distinct and the windows.
    adm = (
        admission.select(*cols)
        .repartition("patient_id")
        .distinct()
        .withColumn("prior_admissions", (F.rank().over(patient.orderBy("date_of_admission")) - 1).cast("bigint"))
        .withColumn("next", F.lead("date_of_admission").over(patient.orderBy("date_of_admission", "admission_id")))
    )
    began = F.struct(start.alias("at"), F.lit(1).alias("kind"))
    ended = F.when(end > start, F.struct(end.alias("at"), F.lit(0).alias("kind"))).when(
        end <= start, F.struct(start.alias("at"), F.lit(2).alias("kind"))
    )
    events = adm.select("*", F.inline(F.array_compact(F.array(began, ended))))
    finished = F.col("kind") != 1
    so_far = patient.orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stay = F.struct("discharge_date", "admission_id", "date_of_admission")
    known = events.withColumn("prior_billing", F.sum(F.when(finished, F.col("billing_amount"))).over(so_far)).withColumn(
        "last", F.max(F.when(finished, stay)).over(so_far)
    )
    latest = admission.agg(F.max("date_of_admission").alias("latest"))
    return (
        known.where(~finished)
        .crossJoin(F.broadcast(latest))
        .select(
            "admission_id",
            "patient_id",
            "prior_admissions",
            F.coalesce("prior_billing", F.lit(0)).cast("decimal(22,2)").alias("prior_billing"),
            floor_days_between("last.date_of_admission", "last.discharge_date").alias("last_stay_days"),
            floor_days_between("last.discharge_date", "date_of_admission").alias("days_since_discharge"),
            F.when(within_gap("date_of_admission", "next", max_days), True)
            .when(start + F.make_dt_interval(F.lit(max_days)) <= F.col("latest"), False)
            .alias("readmitted"),
        )
    )


def admission_features(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's history as known when an admission began, with a 30-day readmission label."""
    return describe_admissions(read_table(spark, root, "wh_admission"))


ADMISSION_FEATURES_SQL = """
WITH a AS (
  SELECT DISTINCT admission_id, patient_id, date_of_admission AS t, discharge_date AS e, billing_amount FROM wh_admission),
n AS (SELECT *, lead(t) OVER (PARTITION BY patient_id ORDER BY t, admission_id) AS nxt, max(t) OVER () AS latest FROM a),
h AS (
  SELECT n.admission_id, count(p.admission_id) AS prior_admissions,
         coalesce(sum(p.billing_amount) FILTER (p.e <= n.t), 0) AS prior_billing,
         max({'e': p.e, 'id': p.admission_id, 't': p.t}) FILTER (p.e <= n.t) AS last
  FROM n LEFT JOIN a p ON p.patient_id = n.patient_id AND p.t < n.t
  GROUP BY n.admission_id)
SELECT n.admission_id, n.patient_id, prior_admissions, CAST(prior_billing AS DECIMAL(22,2)) AS prior_billing,
       CAST(floor((epoch_us(last.e) - epoch_us(last.t)) / 86400000000.0) AS INTEGER) AS last_stay_days,
       CAST(floor((epoch_us(n.t) - epoch_us(last.e)) / 86400000000.0) AS INTEGER) AS days_since_discharge,
       CASE WHEN epoch_us(nxt) - epoch_us(n.t) <= 30 * 86400000000 THEN true
            WHEN epoch_us(latest) - epoch_us(n.t) < 30 * 86400000000 THEN NULL
            ELSE false END AS readmitted
FROM n JOIN h USING (admission_id)
"""
