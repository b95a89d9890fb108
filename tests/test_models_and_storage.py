"""Held-out quality of the models, and the stored layouts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck
from wardbook.plans import analytics as A
from wardbook.plans import models
from wardbook.plans import storage as ST
from wardbook.plans.models import length_of_stay_model, readmission_risk_model, train_stay_model
from wardbook.sources.layouts import admissions_between


def test_readmission_model_beats_chance_on_held_out_rows(spark):
    scored = readmission_risk_model(spark, data_dir("sf0.01"))
    test = scored.where("held_out")
    assert 0 < test.count() < scored.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(test)
    assert auc > 0.6, auc
    assert scored.where("label IS NULL").count() > 0


def test_stay_model_beats_the_mean_on_held_out_rows(spark):
    pred = length_of_stay_model(spark, data_dir("sf0.01"))
    train_mean = pred.where("not held_out").agg(F.avg("los")).collect()[0][0]
    test = pred.where("held_out")
    rmse_model, rmse_mean = test.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("los")) ** 2)),
        F.sqrt(F.avg((F.lit(train_mean) - F.col("los")) ** 2)),
    ).collect()[0]
    assert rmse_model < rmse_mean * 0.9, (rmse_model, rmse_mean)
    assert pred.where("not held_out").count() > 3 * pred.where("held_out").count() > 0


def test_training_computes_the_features_once(spark):
    rows = [(i, i % 7, f"c{i % 3}", f"t{i % 2}", float(i % 50), f"h{i % 5}", float(i % 9)) for i in range(300)]
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    stays = spark.createDataFrame(
        rows, "stay_id bigint, n int, condition string, admission_type string, age double, hospital string, los double"
    )
    assert train_stay_model(stays.mapInArrow(count, stays.schema)).count() == 300
    assert seen.value == 300


def test_stay_model_keeps_no_matrix_of_hospitals(spark, monkeypatch):
    """The model must give the exact solver's predictions without using it."""
    rows = [(i, "c", "t", float(i % 50), f"h{i % 40}", float(i % 40 + i % 3)) for i in range(2_000)]
    stays = spark.createDataFrame(
        rows, "stay_id bigint, condition string, admission_type string, age double, hospital string, los double"
    )
    solvers = []

    def regression(**options):
        solvers.append(options.get("solver"))
        return LinearRegression(**options)

    monkeypatch.setattr(models, "LinearRegression", regression)
    got = {r.stay_id: r.prediction for r in train_stay_model(stays).collect()}
    monkeypatch.setattr(models, "LinearRegression", lambda **options: LinearRegression(**options | {"solver": "normal"}))
    want = {r.stay_id: r.prediction for r in train_stay_model(stays).collect()}
    assert solvers == ["l-bfgs"]
    assert got == pytest.approx(want, abs=1e-3)


def test_clustered_table_round_trips_and_gives_the_same_readmissions(spark, tmp_out):
    root = data_dir("odd")
    clustered = ST.clustered_admissions(spark, root, location=tmp_out + "/clustered", buckets=4)
    assert_same_rows(clustered, duck(root), ST.CLUSTERED_ADMISSIONS_SQL)
    from_layout = ST.readmissions_from_clustered(spark, clustered, root)
    assert_same_rows(from_layout, duck(root), A.READMISSIONS_30D_SQL)


def test_partitioned_table_round_trips_and_prunes(spark, tmp_out):
    root = data_dir("odd")
    path = tmp_out + "/by_month"
    back = ST.partitioned_admissions(spark, root, location=path)
    assert_same_rows(back, duck(root), ST.PARTITIONED_ADMISSIONS_SQL)
    march = admissions_between(spark, path, dt.date(2021, 3, 1), dt.date(2021, 3, 31))
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(admission_year" in plan
    want = back.where(F.to_date("date_of_admission").between("2021-03-01", "2021-03-31"))
    assert march.count() == want.count() > 0
