"""Quality rules: a learned classifier behind a few exact counts.

Two logistic regressions over hashed word and character n-grams are fitted on
labelled documents, one for quality and one for toxicity, and calibrated on
labelled documents that the fit has not seen.  Every text is then scored in
Arrow batches against fixed thresholds.  Documents that are short or that
mostly repeat themselves are rejected whatever the classifier says.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.tables import read
from wardbook.llm.textbytes import TextBlock, lists, mix, repeated, struct_udf

BITS = 16
CHARACTERS = 3
CHARACTER_SCALE = 200.0
#: Every character starts an n-gram, so a block takes some hundred times its size in memory.
BLOCK_BYTES = 1 << 18
SYMBOLS = b"[#*$%&|<>]"[1:-1]
MIN_WORDS = 50
MAX_TRAINING_ROWS = 8_000
#: An absolute penalty keeps few n-grams, so the fit holds on unseen documents.
L1_PENALTY = 0.001
QUALITY_AT_LEAST = 0.5
TOXIC_BELOW = 0.5

COUNTS = [
    ("n_words", pa.int64()),
    ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
]


@dataclass(frozen=True)
class LinearModel:
    """A weight per hashed n-gram and the calibrated line from score to log-odds."""

    weights: np.ndarray
    slope: float
    offset: float


def base_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated 3-word windows."""
    starts, ends = block.words()
    text = block.text_of(starts)
    seed = mix(text.astype(np.uint64))
    word = block.hashes(starts, ends)
    spaces = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    chars = np.concatenate([[0], np.cumsum(spaces[ends] - spaces[starts])])
    edges = np.searchsorted(starts, block.starts)

    line_starts, line_ends = block.lines()
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_text = block.text_of(line_starts)
    _, first = np.unique(block.hashes(line_starts, line_ends) ^ mix(line_text.astype(np.uint64)), return_index=True)
    lines = np.bincount(line_text, minlength=block.n) - np.bincount(line_text[first], minlength=block.n)

    in_repeat = np.zeros(len(starts), bool)
    if len(starts) > 2:
        inside = text[2:] == text[:-2]
        windows = mix(mix(word[:-2] ^ seed[:-2]) + word[1:-1]) + word[2:]
        again = np.flatnonzero(inside)[repeated(windows[inside])]
        for k in range(3):
            in_repeat[again + k] = True
    return {
        "n_words": np.diff(edges),
        "word_chars": np.diff(chars[edges]),
        "n_symbols": block.count(np.flatnonzero(np.isin(block.data, np.frombuffer(SYMBOLS, np.uint8)))),
        "n_dup_lines": lines,
        "n_repeat_words": block.count(starts[in_repeat]),
    }


def ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams by text: distinct word ones (text, column), then all character ones.

    Word n-grams are single letter runs and pairs of neighbours, in lower case.
    Character n-grams are ``CHARACTERS`` characters long and keep their case.
    """
    low = block.lowered()
    letters = (low.data >= 128) | ((low.data >= 97) & (low.data <= 122))
    starts, ends = low.runs(letters)
    text, word = low.text_of(starts), low.hashes(starts, ends)
    pair = mix(word[:-1] * np.uint64(3) + word[1:])[text[1:] == text[:-1]]
    owner = np.concatenate([text, text[1:][text[1:] == text[:-1]]]).astype(np.uint64)
    column = np.concatenate([word, pair]) >> np.uint64(64 - BITS)
    keys = np.unique((owner << np.uint64(BITS)) | column)

    at = np.append(block.characters(), len(block.data))
    first, last = at[:-CHARACTERS], at[CHARACTERS:]
    char_text = block.text_of(first)
    inside = last <= block.starts[char_text + 1]
    grams = (block.hashes(first[inside], last[inside]) >> np.uint64(64 - BITS)).astype(np.int64)
    return (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), char_text[inside], grams + (1 << BITS)


def _features(block: TextBlock) -> dict:
    """Sparse rows for the fit: distinct columns and their values."""
    text, column, char_text, grams = ngrams(block)
    width = BITS + 1
    keys, counts = np.unique((char_text << width) | grams, return_counts=True)
    owner = keys >> width
    total = np.maximum(np.bincount(char_text, minlength=block.n), 1)
    rows = np.concatenate([text, owner])
    order = np.argsort(rows, kind="stable")
    n = np.bincount(rows, minlength=block.n)
    values = np.concatenate([np.ones(len(text)), CHARACTER_SCALE * counts / total[owner]])
    return {
        "columns": lists(np.concatenate([column, keys & ((1 << width) - 1)])[order].astype(np.int32), n),
        "values": lists(values[order], n),
    }


FEATURES = pa.struct([("columns", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])


def labelled_features(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """N-grams and their values of at most ``max_rows`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("double").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).cast("double").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # Every fifth row of each class is held out, so both parts have a class of two rows or more.
    of_class = Window.partitionBy("quality", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = chosen.withColumn("held_out", F.row_number().over(of_class) % 5 == 2)
    features = F.arrow_udf(struct_udf(_features, FEATURES, BLOCK_BYTES), "columns array<int>, values array<double>")
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("quality", "toxic", "held_out", features("text").alias("f"))
        .select("quality", "toxic", "held_out", "f.columns", "f.values")
    )


def as_vectors(features: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``features`` as vectors over the columns that occur in them, and these columns.

    The fit keeps dozens of vectors of this length on the driver.  A column that
    never occurs gets no weight, so leaving it out changes nothing but their size.
    """
    occurring = features.select(F.explode("columns").alias("column")).distinct().toArrow()["column"].to_numpy()
    columns = np.union1d(occurring, [0]).astype(np.int32)  # never empty, as a fit needs a column
    vector = F.udf(lambda c, v: Vectors.sparse(len(columns), np.searchsorted(columns, c), v), VectorUDT())
    return features.select("quality", "toxic", "held_out", vector("columns", "values").alias("features")), columns


def calibrated(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds of ``good`` as a line of the score, by Newton's method."""
    middle, spread = scores.mean(), scores.std() or 1.0
    x = np.column_stack([(scores - middle) / spread, np.ones(len(scores))])
    line = np.zeros(2)
    # A small penalty keeps the slope finite when a score tells all rows apart.
    penalty = np.array([0.01, 1e-9])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -500, 500)))
        slope = x.T @ (p - good) / len(good) + penalty * line
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(good) + np.diag(penalty), slope)
        line -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(line[0] / spread), float(line[1] - line[0] * middle / spread)


def fit(features: DataFrame, columns: np.ndarray, label: str) -> LinearModel:
    """Fit on four fifths of the rows and calibrate on the rest."""
    model = LogisticRegression(
        labelCol=label, regParam=L1_PENALTY, elasticNetParam=1.0, standardization=False, maxIter=25, tol=1e-4
    ).fit(features.where("NOT held_out"))
    scored = model.transform(features.where("held_out")).select(label, vector_to_array("rawPrediction")[1].alias("score")).toArrow()
    slope, offset = calibrated(scored["score"].to_numpy(), scored[label].to_numpy())
    # Every step of the fit leaves vectors and broadcasts behind on the driver, whose heap would grow with each fit.
    features.sparkSession._jvm.System.gc()
    weights = np.zeros(2 << BITS)
    weights[columns] = model.coefficients.toArray()
    return LinearModel(weights, slope, offset + slope * float(model.intercept))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> dict[str, LinearModel | None]:
    """A model for each label; None if the labelled rows that train or calibrate it lack a class."""
    known = labelled_features(docs, labels, max_rows).repartition(3).persist()
    try:
        found = known.select("held_out", "quality", "toxic").distinct().collect()
        seen = {label: {(r.held_out, r[label]) for r in found} for label in ("quality", "toxic")}
        features, columns = as_vectors(known)
        features.persist()
        try:
            return {label: fit(features, columns, label) if len(kinds) == 4 else None for label, kinds in seen.items()}
        finally:
            features.unpersist()
    finally:
        known.unpersist()


def assess(spark: SparkSession, models: dict[str, LinearModel | None], text: Column) -> Column:
    """A struct per text: the base counts and both calibrated probabilities.

    A model that could not be fitted for lack of labels gives a null probability.
    """
    shared = spark.sparkContext.broadcast(
        {label: m and (m.weights, m.slope, m.offset) for label, m in models.items()}
    )
    schema = pa.struct([*COUNTS, *((f"p_{label}", pa.float64()) for label in models)])

    def measure(block: TextBlock) -> dict:
        out = base_counts(block)
        known, column, char_text, grams = ngrams(block)
        total = np.maximum(np.bincount(char_text, minlength=block.n), 1)
        for label, m in shared.value.items():
            if m is None:
                out[f"p_{label}"] = pa.nulls(block.n, pa.float64())
                continue
            weights, slope, offset = m
            score = np.bincount(known, weights[column], block.n)
            score += np.bincount(char_text, weights[grams], block.n) * CHARACTER_SCALE / total
            out[f"p_{label}"] = 1 / (1 + np.exp(-np.clip(slope * score + offset, -500, 500)))
        return out

    ddl = ", ".join(f"{f.name} {'double' if pa.types.is_floating(f.type) else 'bigint'}" for f in schema)
    return F.arrow_udf(struct_udf(measure, schema, BLOCK_BYTES), ddl).asNondeterministic()(text)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a struct ``_quality``: counts, probabilities, base_failed and kept.

    A null text has no words and fails.  Without labels of both kinds, only the
    base rules decide.  Repeated rows get the same verdict.
    """
    models = train(docs, labels)
    q = F.col("_quality")
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > 50 * q.n_words)
    good = F.coalesce(q.p_quality >= QUALITY_AT_LEAST, F.lit(True)) & F.coalesce(q.p_toxic < TOXIC_BELOW, F.lit(True))
    return docs.withColumn("_quality", assess(docs.sparkSession, models, F.col("text"))).withColumn(
        "_quality", q.withField("base_failed", failed).withField("kept", ~failed & good)
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document, with the counts and probabilities behind it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, read(spark, folder, "labels")).select("doc_id", "_quality.*")
