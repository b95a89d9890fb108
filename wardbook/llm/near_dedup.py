"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its 5-word shingles.  Two small collections of half
keys are computed, each half key from a few MinHashes, and every pair of one
from each collection is a table key.  ``HALVES`` squared tables thus cost only
twice ``HALVES`` half keys.  Documents that share a key are compared with the
first document there, and a link counts only if the full sets confirm it.  A
document unlike the first one may still be like others under the key, as in a
family built on one template.  Its partners are found by a prefix join: two sets
that are similar share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.components import connected_components
from wardbook.llm.tables import read, stored
from wardbook.llm.textbytes import TextBlock, blocks, lists, mix, struct_udf

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
HALVES = 8
HASHES_PER_HALF = 2
PAIRS_AT_ONCE = 64
#: Shingles are ordered by the size of their bucket.  Any order gives the same links.
RARITY_BITS = 20
#: Ids are looked up by bucket, so what every task gets has at most this many rows.
ID_BUCKETS = 1 << 20

SIGNATURE = pa.struct(
    [("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("keys", pa.list_(pa.int64()))]
)


def shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, by text: text and 64-bit hash.

    A text of fewer than five words has one shingle, all its words.
    """
    low = block.lowered()
    starts, ends = low.words()
    text, word = low.text_of(starts), low.hashes(starts, ends)
    found = []
    chained, k = word, 1
    few = np.bincount(text, minlength=block.n)[text] if len(text) else text
    while k < SHINGLE_WORDS and len(chained):
        whole = (few[: len(chained)] == k) & np.concatenate([[True], text[1 : len(chained)] != text[: len(chained) - 1]])
        found.append((text[: len(chained)][whole], chained[whole]))
        chained = mix(chained[:-1] * np.uint64(3) + word[k:])
        k += 1
    inside = text[SHINGLE_WORDS - 1 :] == text[: len(chained)]
    found.append((text[: len(chained)][inside], chained[inside]))
    text, shingle = (np.concatenate(x) for x in zip(*found))
    _, first = np.unique(shingle ^ mix(text.astype(np.uint64)), return_index=True)
    order = first[np.argsort(text[first], kind="stable")]
    return text[order], shingle[order]


def signature(block: TextBlock) -> dict:
    """Set size, a 128-bit fingerprint of the set, and its table keys."""
    text, shingle = shingles(block)
    n = np.bincount(text, minlength=block.n)
    some = np.flatnonzero(n)
    first = np.searchsorted(text, some)
    sums = np.zeros((2, block.n), np.uint64)
    keys = np.zeros((len(some), HALVES, HALVES), np.uint64)
    if len(some):
        for k in range(2):
            sums[k, some] = np.add.reduceat(mix(shingle + np.uint64(k + 1)), first)
        seeds = mix(np.arange(1, 2 * HALVES * HASHES_PER_HALF + 1, dtype=np.uint64))
        halves = np.zeros((2 * HALVES, len(some)), np.uint64)
        for i, seed in enumerate(seeds):
            values = (shingle ^ seed) * (seed | np.uint64(1))
            values ^= values >> np.uint64(29)
            halves[i // HASHES_PER_HALF] = mix(halves[i // HASHES_PER_HALF] + np.minimum.reduceat(values, first))
        tables = np.arange(HALVES * HALVES, dtype=np.uint64).reshape(1, HALVES, HALVES)
        keys = mix(halves[:HALVES].T[:, :, None] * np.uint64(3) + halves[HALVES:].T[:, None, :] + tables)
    return {
        "n_shingles": n,
        "set_a": sums[0].view(np.int64),
        "set_b": sums[1].view(np.int64),
        "keys": lists(keys.reshape(-1).view(np.int64), (n > 0) * HALVES * HALVES),
    }


def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts reach the similarity."""
    out = [np.zeros(0, bool)]
    for at in range(0, len(left), PAIRS_AT_ONCE):
        sets = []
        for side in (left, right):
            block = next(blocks(side.slice(at, PAIRS_AT_ONCE), size=1 << 62))
            text, shingle = shingles(block)
            sets.append((np.bincount(text, minlength=block.n), text, shingle ^ mix(text.astype(np.uint64))))
        (n, text, keys), (m, _, others) = sets
        _, common, _ = np.intersect1d(keys, others, assume_unique=True, return_indices=True)
        both = np.bincount(text[common], minlength=len(n))
        out.append((both > 0) & (100 * both >= SIMILARITY_PERCENT * (n + m - both)))
    return pa.array(np.concatenate(out))


def texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of the documents in ``ids`` (one column), and some others.

    Most documents are in no pair.  They are left out by the bucket of their id before
    texts are shuffled.
    """
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(ID_BUCKETS))
    wanted = ids.select(bucket(ids.columns[0]).alias("bucket")).distinct()
    return texts.join(F.broadcast(wanted), bucket("doc_id") == F.col("bucket"), "left_semi")


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` of ids a and b with ``alike``: whether their texts reach the similarity."""
    pairs = stored(pairs, "pairs")
    texts = texts_of(pairs.select(F.explode(F.array("a", "b"))), texts)
    similar.__annotations__.update({"left": pa.Array, "right": pa.Array, "return": pa.Array})
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", F.arrow_udf(similar, "boolean")("text_a", "text_b").alias("alike"))
    )


def bucket_sizes(texts: DataFrame) -> np.ndarray:
    """How many of the texts' shingles fall into each of ``2**RARITY_BITS`` buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                total += np.bincount(shingles(block)[1] >> np.uint64(64 - RARITY_BITS), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    counts = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << RARITY_BITS, np.int64)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def prefix_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Every pair of ``members`` that can be similar and is still needed: ids a and b.

    ``members`` has doc_id, component and ``apart``.  A pair is needed if its
    components differ and one of the two is ``apart``.  With shingles in one order
    for all, rare ones first, similar sets of sizes n and m have their first common
    shingle so early that enough others can follow it in both.
    """
    texts = texts_of(members.select("doc_id"), texts)
    sizes = members.sparkSession.sparkContext.broadcast(bucket_sizes(texts))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for block in blocks(batch["text"]):
                text, shingle = shingles(block)
                order = np.lexsort((shingle, sizes.value[shingle >> np.uint64(64 - RARITY_BITS)], text))
                n = np.bincount(text, minlength=block.n)
                rest = n[text] - (np.arange(len(text)) - (np.cumsum(n) - n)[text])
                early = 100 * rest >= SIMILARITY_PERCENT * n[text]
                of = text[early]
                rows = batch.select(["doc_id", "component", "apart"]).take(pa.array(of + row))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(shingle[order][early].view(np.int64)), pa.array(n[of]), pa.array(rest[early])],
                    ["doc_id", "component", "apart", "shingle", "n", "rest"],
                )
                row += block.n

    early = stored(
        members.join(texts, "doc_id").select("doc_id", "component", "apart", "text").mapInArrow(
            prefixes, "doc_id bigint, component bigint, apart boolean, shingle bigint, n bigint, rest bigint"
        ),
        "prefixes",
    )
    # The smaller set of a pair needs a shorter prefix, which leaves out what a whole family shares.
    smaller = early.where(f"{100 + SIMILARITY_PERCENT} * rest >= {2 * SIMILARITY_PERCENT} * n")
    met = (
        (F.col("x.component") != F.col("y.component"))
        & (F.col("x.apart") | F.col("y.apart"))
        & (F.struct("y.n", "y.doc_id") < F.struct("x.n", "x.doc_id"))
        & ((100 + SIMILARITY_PERCENT) * F.least("x.rest", "y.rest") >= SIMILARITY_PERCENT * (F.col("x.n") + F.col("y.n")))
    )
    return (
        early.alias("x")
        .join(smaller.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & met)
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Components of the documents under shared keys; ``pairs`` has each with the first one there."""
    checked = stored(confirmed(pairs, texts), "links")
    components = connected_components(checked.where("alike").select("a", "b"))
    unlike = checked.where("NOT alike").select("a").distinct()
    if unlike.isEmpty():
        return components
    members = checked.join(unlike, "a").groupBy("b").agg(F.max(~F.col("alike")).alias("apart"))
    members = members.join(components, F.col("b") == F.col("node"), "left").select(
        F.col("b").alias("doc_id"), "apart", F.coalesce("component", "b").alias("component")
    )
    more = stored(confirmed(prefix_pairs(stored(members, "members"), texts), texts).where("alike").select("a", "b"), "more-links")
    if more.isEmpty():
        return components
    return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, and component_id, the least id that links reach.

    Texts with equal sets are one class from the start, so copies never become
    pairs.  A null text or one without words has no shingles and no links.  A row
    without an id takes its class's component and links nothing itself.  Rows that
    share an id share its component.
    """
    sign = F.arrow_udf(
        struct_udf(signature, SIGNATURE), "n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>"
    ).asNondeterministic()
    signed = stored(docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))

    keyed = (
        signed.join(classes, same)
        .where("doc_id = first")
        .select("first", F.explode("keys").alias("key"))
    )
    tables = keyed.groupBy("key").agg(F.min("first").alias("a"), F.max("first").alias("z")).where("a < z").select("key", "a")
    pairs = keyed.join(tables, "key").where("a < first").select("a", F.col("first").alias("b")).distinct()
    components = linked(pairs, docs.select("doc_id", "text"))
    reached = classes.join(components, classes["first"] == components["node"], "left").select(
        *same, F.coalesce("component", "first").alias("component")
    )
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return signed.join(reached, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", alone).alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether it stands for the group."""
    return near_duplicates(read(spark, folder, "documents")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
