"""Patient identity resolution.

Two patient rows are the same person when their names match after Unicode
case folding and whitespace collapsing, gender and blood type are equal,
and ages differ by at most one; links chain.  Within a block of equal
(name, gender, blood type), linking by age difference <= 1 makes the
connected components exactly the runs of consecutive distinct ages, so no
iterative graph search is needed: a window over each block's distinct ages
(at most a few hundred values, however many rows share the block) finds the
runs, and two aggregates map rows to their person.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wardbook.functions.text import WHITESPACE_CLASS
from wardbook.sources.warehouse import read_table


def casefold(c: Column) -> Column:
    """Unicode case folding as an Arrow-batched pandas UDF (Spark's lower() is not folding).

    The UDF body is a local function, so it is shipped to executors by value
    and works even where this package is not installed.
    """

    def fold(names: pd.Series) -> pd.Series:
        # Full folding: "ß" becomes "ss" and a final sigma becomes sigma.
        return names.str.casefold()

    return pandas_udf(fold, "string")(c)


def name_key(name: Column) -> Column:
    """Case-folded name with whitespace runs collapsed to one space and the ends trimmed."""
    collapsed = F.regexp_replace(name, f"{WHITESPACE_CLASS}+", " ")
    trimmed = F.regexp_replace(collapsed, "^ | $", "")
    return casefold(trimmed)


def resolve_identities(patient: DataFrame) -> DataFrame:
    """(patient_id, person_id, group_size): person_id is the smallest id of the person's rows."""
    keyed = patient.select(
        "patient_id", name_key(F.col("name")).alias("_name"), "gender", "blood_type", "age"
    )
    block = ["_name", "gender", "blood_type"]
    ages = keyed.select(*block, "age").distinct()
    by_age = Window.partitionBy(*block).orderBy("age")
    runs = (
        ages.withColumn("_new", F.coalesce((F.col("age") - F.lag("age").over(by_age)) > 1, F.lit(True)).cast("int"))
        .withColumn("_run", F.sum("_new").over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .drop("_new")
    )
    members = keyed.join(runs, block + ["age"], "inner")
    persons = members.groupBy(*block, "_run").agg(
        F.min("patient_id").alias("person_id"), F.count(F.lit(1)).alias("group_size")
    )
    return members.join(persons, block + ["_run"], "inner").select("patient_id", "person_id", "group_size")


def patient_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Link patient rows that are the same person despite case, spacing or a birthday."""
    return resolve_identities(read_table(spark, root, "wh_patient"))
