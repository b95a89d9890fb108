"""Bringing any admissions frame into the dashboard's shape.

Frames exported by other tools carry variant headers (``Facility``,
``Physician``, ``Visit Date`` ...), may miss the billing column, and may
lack insurer or condition values.  These helpers canonicalise the names, find
and parse the admission date, default the billing column, and optionally
fill missing categories with a deterministic pseudo-random choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Canonical column -> synonyms, in priority order.
SYNONYMS = {
    "hospital_name": ["hospital", "facility"],
    "doctor_name": ["doctor", "physician"],
    "insurance_provider": ["insurer", "insurance", "payer"],
    "medical_condition": ["condition", "diagnosis", "test_results"],
    "admission_type": ["type"],
    "billing_amount": ["amount", "bill"],
    "gender": ["sex", "patient_gender"],
    "blood_type": ["blood", "blood_group"],
    "age": ["patient_age", "age_at_admission"],
}

# Candidate admission date columns, in priority order.
DATE_COLUMNS = ["admission_date", "date_of_admission", "date", "visit_date"]

# Default choices for filling missing categories.
DEFAULT_CHOICES = {
    "insurance_provider": ["Blue Cross", "Medicare", "UnitedHealthcare", "Aetna", "Cigna"],
    "medical_condition": ["Normal", "Abnormal", "Inconclusive"],
}


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case and trim every name, turning spaces into ``_``."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def canonicalize_columns(df: DataFrame) -> DataFrame:
    """Rename the first present synonym of each absent canonical column."""
    out = df
    for canonical, synonyms in SYNONYMS.items():
        if canonical in out.columns:
            continue
        for s in synonyms:
            if s in out.columns:
                out = out.withColumnRenamed(s, canonical)
                break
    return out


def _strict_timestamp(c: F.Column, name: str) -> F.Column:
    parsed = F.try_to_timestamp(c.cast("string"))
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(F.lit(f"unparseable {name} value"))).otherwise(
        parsed
    )


def detect_date_column(df: DataFrame) -> DataFrame:
    """Make the first present date column ``date_of_admission``, parsed; fail clearly if none."""
    found = next((c for c in DATE_COLUMNS if c in df.columns), None)
    if found is None:
        raise ValueError(f"no admission date column found; looked for {DATE_COLUMNS} in {df.columns}")
    out = df
    if found != "date_of_admission":
        out = out.drop("date_of_admission").withColumnRenamed(found, "date_of_admission")
    for c in ("date_of_admission", "discharge_date"):
        if c in out.columns and dict(out.dtypes)[c] == "string":
            out = out.withColumn(c, _strict_timestamp(F.col(c), c))
    return out


def default_billing(df: DataFrame) -> DataFrame:
    """Add ``billing_amount = 0`` when the column is absent; NULL cells stay NULL."""
    if "billing_amount" in df.columns:
        return df
    return df.withColumn("billing_amount", F.lit(0).cast("decimal(12,2)"))


def _label(df: DataFrame, name: str, key: str, prefix: str, unnamed: str) -> F.Column:
    """The name, else the key with a prefix, else a word for an unknown one."""
    if key in df.columns:
        fallback = F.concat(F.lit(prefix), F.col(key).cast("string"))
    else:
        fallback = F.lit("Unknown" if name in df.columns else unnamed)
    return F.coalesce(name, fallback) if name in df.columns else fallback


def display_labels(df: DataFrame) -> list[F.Column]:
    """display_hospital, display_doctor and display_type for whichever name and key columns ``df`` has."""
    kind = F.lit("Standard")
    return [
        _label(df, "hospital_name", "hospital_key", "Hospital ", "Unknown Hospital").alias("display_hospital"),
        _label(df, "doctor_name", "doctor_key", "Dr. ", "Unknown Doctor").alias("display_doctor"),
        (F.coalesce("admission_type", kind) if "admission_type" in df.columns else kind).alias("display_type"),
    ]


def canonicalize_frame(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Normalise names, resolve synonyms, find the date, default billing.

    With ``columns``, the result is projected to that order.
    """
    out = default_billing(detect_date_column(canonicalize_columns(normalize_column_names(df))))
    return out.select(*columns) if columns else out


def impute_categories(
    df: DataFrame,
    column: str = "insurance_provider",
    choices: list[str] | None = None,
    seed: int = 42,
    key: str = "admission_key",
    out: str | None = None,
) -> DataFrame:
    """Fill NULL or empty ``column`` cells with a deterministic pseudo-random choice.

    The choice index is the first 8 hex digits of MD5("<key>:<seed>") read as
    an unsigned number, modulo the number of choices, so the same row always
    gets the same value on any engine.  An absent column is filled for every
    row.  The result goes to ``out`` (default: ``column`` itself).
    """
    options = choices or DEFAULT_CHOICES.get(column)
    if not options:
        raise ValueError(f"no choices given for {column!r}")
    digest = F.md5(F.concat(F.col(key).cast("string"), F.lit(":"), F.lit(str(seed))))
    index = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(len(options))
    pick = F.element_at(F.array(*[F.lit(o) for o in options]), (index + 1).cast("int"))
    current = F.col(column) if column in df.columns else F.lit(None).cast("string")
    filled = F.when(current.isNull() | (current == ""), pick).otherwise(current)
    return df.withColumn(out or column, filled)
