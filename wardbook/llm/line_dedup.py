"""Near-duplicate lines by a deletion-neighbourhood join.

Two lines are near-duplicates if at most one word was inserted, deleted or
replaced.  Then deleting at most one word from each makes them equal, so every
such variant is emitted as a hashed key and equal keys are joined.  The edit
distance of the joined lines is verified, and the earliest line stays.  Lines of
which no half occurs in another line cannot have a partner and emit nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.tables import read, stored, with_copy
from wardbook.llm.textbytes import BASE, TextBlock, powers, lists, mix, struct_udf

#: Shorter lines go only if they are equal to an earlier one.
MIN_WORDS = 5
#: More lines than a text can have, and more rows than may share ids.
LINES_MOST = 1 << 31

LINE = pa.struct([("line", pa.int32()), ("key", pa.int64()), ("halves", pa.list_(pa.int64()))])
VARIANT = pa.struct([("variant", pa.int64()), ("place", pa.int32())])


class WordSequences:
    """The lines of a block that have a word, as ranges of its words."""

    def __init__(self, block: TextBlock):
        starts, ends = block.words()
        words = block.hashes(starts, ends)
        self.up, self.down = powers(BASE, len(words) + 1), powers(pow(BASE, -1, 1 << 64), len(words) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.up[:-1], dtype=np.uint64)])
        line_starts, line_ends = block.lines()
        first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
        some = last > first
        self.first, self.last, self.n = first[some], last[some], (last - first)[some]
        self.text = block.text_of(line_starts[some])
        feeds = np.flatnonzero(block.data == 10)
        before = np.searchsorted(feeds, line_starts[some])
        self.line = before - np.searchsorted(feeds, block.starts[self.text])

    def span(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (self.sums[last] - self.sums[first]) * self.down[first]

    def keys(self) -> np.ndarray:
        return mix(self.span(self.first, self.last) + self.n.astype(np.uint64))


def _lines(block: TextBlock) -> dict:
    """Each text's lines with a word: number, hash of the words, and hashes of their halves."""
    s = WordSequences(block)
    halves = []
    for length in (s.n // 2, (s.n - 1) // 2):
        size = length.astype(np.uint64) * np.uint64(2)
        halves.append(mix(s.span(s.first, s.first + length) + size))
        halves.append(mix(s.span(s.last - length, s.last) + size + np.uint64(1)))
    long = s.n >= MIN_WORDS
    halves = np.stack(halves, axis=1)[long].reshape(-1).view(np.int64)
    rows = pa.StructArray.from_arrays(
        [pa.array(s.line, pa.int32()), pa.array(s.keys().view(np.int64)), lists(halves, long * 4)], fields=list(LINE)
    )
    return {"lines": lists(rows, np.bincount(s.text, minlength=block.n))}


def _variants(block: TextBlock) -> dict:
    """Every text is one line here: its hash at place -1, and its hash without the word at each place."""
    s = WordSequences(block)
    line = np.repeat(np.arange(len(s.n)), s.n)
    place = np.arange(len(line)) - np.repeat(np.cumsum(s.n) - s.n, s.n)
    gap = s.first[line] + place
    without = s.span(s.first[line], gap) + s.span(gap + 1, s.last[line]) * s.up[place]
    order = np.argsort(np.concatenate([line, np.arange(len(s.n))]), kind="stable")
    variant = np.concatenate([mix(without + (s.n[line] - 1).astype(np.uint64)), s.keys()])[order]
    places = np.concatenate([place, np.full(len(s.n), -1)])[order]
    rows = pa.StructArray.from_arrays([pa.array(variant.view(np.int64)), pa.array(places, pa.int32())], fields=list(VARIANT))
    counts = np.zeros(block.n, np.int64)
    counts[s.text] = s.n + 1
    return {"variants": lists(rows, counts)}


def one_edit_apart(left: list[str], right: list[str]) -> bool:
    """Whether at most one word is inserted, deleted or replaced."""
    if abs(len(left) - len(right)) > 1:
        return False
    i = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))
    rest, other = left[i + (len(left) >= len(right)) :], right[i + (len(right) >= len(left)) :]
    return rest == other


def _verified(left: pa.Array, right: pa.Array) -> pa.Array:
    words = lambda text: text.translate({c: " " for c in range(9, 14)}).split(" ")
    some = lambda text: [w for w in words(text) if w]
    return pa.array([one_edit_apart(some(a), some(b)) for a, b in zip(left.to_pylist(), right.to_pylist())], pa.bool_())


def _picked(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    """The lines of each text that have the given numbers."""
    out = []
    for text, wanted in zip(texts.to_pylist(), numbers.to_pylist()):
        parts = text.split("\n")
        out.append([parts[i] for i in wanted])
    return pa.array(out, pa.list_(pa.string()))


def _near(texts: DataFrame) -> DataFrame:
    """Of lines with key, at and text, those one edit from an earlier one: key and its place, ``earlier``.

    Lines without the same word differ in that word alone.  A line that equals
    another without one of its words differs by that word.  So the earliest place
    of each kind under a key is all that a line has to be compared with.
    """
    vary = F.arrow_udf(
        struct_udf(_variants, pa.struct([("variants", pa.list_(VARIANT))])), "variants array<struct<variant:bigint,place:int>>"
    ).asNondeterministic()
    whole, shorter, replaced = (F.lit(x).cast("tinyint") for x in range(3))
    gap = F.col("place") >= 0
    keyed = (
        texts.select("at", vary("text").alias("v"))
        .select("at", F.inline("v.variants"))
        .select(
            "at",
            F.inline(
                F.when(
                    gap,
                    F.array(
                        F.struct(F.col("variant").alias("k"), shorter.alias("role")),
                        F.struct(F.xxhash64("variant", "place").alias("k"), replaced.alias("role")),
                    ),
                ).otherwise(F.array(F.struct(F.col("variant").alias("k"), whole.alias("role"))))
            ),
        )
    )
    groups = (
        keyed.groupBy("k")
        .agg(
            F.min(F.when(F.col("role") != shorter, F.col("at"))).alias("to_shorter"),
            F.min(F.when(F.col("role") != whole, F.col("at"))).alias("to_whole"),
            F.min("at").alias("least"),
            F.max("at").alias("most"),
        )
        .where("least < most")
    )
    earlier = F.when(F.col("role") == whole, F.col("to_whole")).otherwise(F.col("to_shorter"))
    pairs = keyed.join(groups, "k").where(earlier < F.col("at")).groupBy("at").agg(F.min(earlier).alias("earlier"))
    _verified.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    return (
        pairs.join(texts, "at")
        .join(texts.select(F.col("at").alias("earlier"), F.col("text").alias("other")), "earlier")
        .where(F.arrow_udf(_verified, "boolean")("text", "other"))
        .select("key", "earlier")
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one: doc_id, line, and the earlier doc_id and line.

    Earlier means a smaller doc_id, or a smaller line number in the same document;
    lines count from 0.  Spacing between words does not matter.  Lines are judged
    on the input.  Lines without a word never repeat.  Rows without an id are left
    out.  Rows that share one follow each other in a fixed order; those with the same
    text too are one document.
    """
    docs = with_copy(docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL"))
    split = F.arrow_udf(
        struct_udf(_lines, pa.struct([("lines", pa.list_(LINE))])),
        "lines array<struct<line:int,key:bigint,halves:array<bigint>>>",
    ).asNondeterministic()
    # A line's place in the corpus as one number, which aggregates fast.
    row = F.col("doc_id").cast("decimal(20,0)") * F.lit(LINES_MOST * LINES_MOST)
    place = (row + F.col("copy") * F.lit(LINES_MOST) + F.col("line")).cast("decimal(38,0)")
    every = docs.select("doc_id", "copy", split("text").alias("s")).select("doc_id", "copy", F.inline("s.lines"))
    every = stored(every.withColumn("at", place), "lines")
    earliest = stored(every.groupBy("key").agg(F.min("at").alias("first")), "distinct-lines")

    halves = every.where("size(halves) > 0").select("key", F.explode(F.array_distinct("halves")).alias("half"))
    met = halves.groupBy("half").agg(F.min("key").alias("a"), F.max("key").alias("z")).where("a < z").select("half")
    hopeful = halves.join(met, "half").select("key").distinct().join(earliest, "key")
    _picked.__annotations__ = {"texts": pa.Array, "numbers": pa.Array, "return": pa.Array}
    pick = F.arrow_udf(_picked, "array<string>").asNondeterministic()
    once = docs.where("copy = 0").unionByName(docs.where("copy > 0").dropDuplicates(["doc_id", "copy"]))
    texts = (
        hopeful.join(every.select(F.col("at").alias("first"), "key", "doc_id", "copy", "line"), ["key", "first"])
        .groupBy("doc_id", "copy")
        .agg(F.collect_set(F.struct("key", "first", "line")).alias("lines"))
        .join(once, ["doc_id", "copy"])
        .select(F.arrays_zip("lines", pick("text", F.col("lines.line")).alias("text")).alias("z"))
        .select(F.inline("z"))
        .select("lines.key", F.col("lines.first").alias("at"), "text")
    )
    near = _near(stored(texts, "hopeful-lines"))

    source = F.coalesce("earlier", "first")
    within = F.pmod(source, F.lit(LINES_MOST * LINES_MOST).cast("decimal(38,0)"))
    return (
        every.join(earliest, "key")
        .join(near, "key", "left")
        .where(source < F.col("at"))
        .select(
            "doc_id",
            "line",
            ((source - within) / F.lit(LINES_MOST * LINES_MOST)).cast("bigint").alias("first_doc_id"),
            F.pmod(within, F.lit(LINES_MOST).cast("decimal(38,0)")).cast("int").alias("first_line"),
        )
    )


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents that repeats an earlier line, up to one word."""
    return repeated_lines(read(spark, folder, "documents"))
