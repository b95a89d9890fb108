"""Models trained on the admission history with Spark MLlib.

Both models build features with DataFrame joins, encode categories with
``StringIndexer`` and ``OneHotEncoder``, and train distributed estimators.
Training reads the features several times, so they are written to the shared folder once.
Readmissions are held out by date and stays by a hash of their id, so the split is
stable across runs and needs no driver-side sampling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import floor_days_between
from wardbook.plans.common import distinct_admissions
from wardbook.plans.operations import describe_admissions
from wardbook.session import scratch_path
from wardbook.sources.warehouse import read_table

HELD_OUT_SHARE = 5  # one row in five is held out


def held_out(id_col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(HELD_OUT_SHARE)) == 0


def _encoders(categorical: list[str]) -> list:
    """Stages that encode all categories in one pass over the rows."""
    indexes, vectors = [f"{c}_idx" for c in categorical], [f"{c}_vec" for c in categorical]
    return [
        StringIndexer(inputCols=categorical, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=vectors, handleInvalid="keep"),
    ]


def _written(features: DataFrame) -> DataFrame:
    path = scratch_path(features.sparkSession, "model-features")
    features.write.parquet(path)
    return features.sparkSession.read.schema(features.schema).parquet(path)


def readmission_features(admission: DataFrame, patient: DataFrame, condition: DataFrame, insurer: DataFrame) -> DataFrame:
    """One row per admission with what is known when it begins, its date, and the label.

    The label is 1 when the patient's next admission comes within 30 days, and null
    for admissions too recent to tell.
    """
    known = distinct_admissions(admission, ["condition_id", "insurance_id", "admission_type", "date_of_admission"])
    number = lambda c, missing: F.coalesce(F.col(c).cast("double"), F.lit(missing))
    text = lambda c: F.coalesce(c, F.lit("unknown")).alias(c)
    return (
        describe_admissions(admission)
        .join(known, "admission_id")
        .join(patient.select("patient_id", "age", "gender"), "patient_id", "left")
        .join(condition, "condition_id", "left")
        .join(insurer, "insurance_id", "left")
        .select(
            "admission_id",
            "patient_id",
            "date_of_admission",
            F.col("readmitted").cast("double").alias("label"),
            number("age", -1.0).alias("age"),
            text("gender"),
            text("admission_type"),
            text("condition_name"),
            text("provider_name"),
            F.log1p(F.col("prior_admissions").cast("double")).alias("prior_admissions"),
            F.log1p(F.greatest(F.col("prior_billing").cast("double"), F.lit(0.0))).alias("prior_billing"),
            number("last_stay_days", -1.0).alias("last_stay_days"),
            F.least(number("days_since_discharge", 3650.0), F.lit(3650.0)).alias("days_since_discharge"),
            (number("days_since_discharge", 3650.0) <= 30).cast("double").alias("back_soon"),
        )
    )


def train_readmission_model(features: DataFrame) -> DataFrame:
    """Fit logistic regression on the earlier admissions; score all of them.

    The latest fifth of the labelled admissions is held out, so the model is judged
    on a time that it has not seen.  Returns (admission_id, patient_id, label, score,
    held_out); an admission without a label is scored, but neither trains nor judges.
    """
    categorical = ["gender", "admission_type", "condition_name", "provider_name"]
    numbers = ["age", "prior_admissions", "prior_billing", "last_stay_days", "days_since_discharge", "back_soon"]
    assembler = VectorAssembler(inputCols=numbers + [f"{c}_vec" for c in categorical], outputCol="features")
    features = _written(features)
    labelled = F.col("label").isNotNull()
    since = features.where(labelled).agg(F.percentile_approx("date_of_admission", 1 - 1 / HELD_OUT_SHARE)).first()[0]
    late = labelled & (F.col("date_of_admission") > F.lit(since))
    model = Pipeline(stages=_encoders(categorical) + [assembler, LogisticRegression(maxIter=50, regParam=0.001)]).fit(
        features.where(labelled & ~late)
    )
    return model.transform(features).select(
        "admission_id", "patient_id", "label", vector_to_array("probability")[1].alias("score"), late.alias("held_out")
    )


def readmission_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Each admission's modelled chance that the patient is readmitted within 30 days."""
    features = readmission_features(
        read_table(spark, root, "wh_admission"),
        read_table(spark, root, "wh_patient"),
        read_table(spark, root, "wh_medical_condition"),
        read_table(spark, root, "wh_insurance_provider"),
    )
    return train_readmission_model(features)


def stay_features(stay: DataFrame, patient: DataFrame) -> DataFrame:
    """Finished stays with condition, type, age and hospital, and their length in days."""
    return stay.join(patient.select("patient_id", "age"), "patient_id", "left").select(
        "stay_id",
        F.col("condition_id").cast("string").alias("condition"),
        F.coalesce("admission_type", F.lit("unknown")).alias("admission_type"),
        F.coalesce(F.col("age").cast("double"), F.lit(-1.0)).alias("age"),
        F.col("hospital_id").cast("string").alias("hospital"),
        floor_days_between("date_of_admission", "discharge_date").cast("double").alias("los"),
    )


def train_stay_model(features: DataFrame) -> DataFrame:
    """Fit ridge regression on the training rows; predict every stay.

    One-hot categories with an L2 penalty shrink toward the overall mean
    stay, so categories with few stays do not overfit.

    Returns (stay_id, los, prediction, held_out).
    """
    features = _written(features)
    categorical = ["condition", "admission_type", "hospital"]
    # The exact solver's matrix would grow with the square of the number of hospitals.
    assembler = VectorAssembler(inputCols=["age"] + [f"{c}_vec" for c in categorical], outputCol="features")
    model = Pipeline(
        stages=_encoders(categorical)
        + [assembler, LinearRegression(labelCol="los", solver="l-bfgs", regParam=0.1, elasticNetParam=0.0, maxIter=50)]
    ).fit(features.where(~held_out("stay_id")))
    return model.transform(features).select("stay_id", "los", "prediction", held_out("stay_id").alias("held_out"))


def length_of_stay_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted length of the register's finished stays from condition, admission type, age and hospital."""
    return train_stay_model(stay_features(read_table(spark, root, "wh_stay"), read_table(spark, root, "wh_patient")))
