"""Benchmark decontamination by latent semantic retrieval.

The benchmark's passages become TF-IDF vectors, with word frequencies from all
documents, and a randomised singular value decomposition over Spark finds the
directions that tell them apart.  Passages of like length are searched for in groups
no larger than the number of directions, so none loses part of its length there.
Windows of every document are projected onto each group's directions; those close to a
passage by cosine are candidates.  A candidate
counts if a longest common subsequence covers enough of the passage's words and
the passage's answer, or its rarest words, occurs there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.tables import read
from wardbook.llm.textbytes import TextBlock, blocks

#: Passages searched for in one pass; a larger benchmark takes more passes.
PASSAGES_AT_ONCE = 5_000
DIRECTIONS = 256
POWER_STEPS = 3
LEAST_WINDOW = 8
#: Words outside the benchmark are counted by bucket.  A full bucket only makes their weight smaller and a window closer.
BUCKET_BITS = 20
COSINE = 0.3
SUBSEQUENCE = 0.6
ANSWER_WORDS = 5
ANSWER_SHARE = 0.6


def words_of(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each run of letters and digits, in lower case."""
    low = block.lowered()
    data = low.data
    starts, ends = low.runs((data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)))
    return low.text_of(starts), low.hashes(starts, ends)


def _split(texts: pd.Series) -> list[np.ndarray]:
    out = []
    for block in blocks(pa.array(texts, pa.string())):
        text, word = words_of(block)
        out += np.split(word, np.searchsorted(text, np.arange(1, block.n)))
    return out


def count_documents(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """How many documents there are, how many have each word of a sorted vocabulary, and how many each bucket of words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    size = len(vocabulary) + 1 + (1 << BUCKET_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(size, np.int64)
        for batch in batches:
            total[len(known)] += batch.num_rows
            for block in blocks(batch["text"]):
                text, word = words_of(block)
                at = np.searchsorted(known, word).clip(max=len(known) - 1)
                bucket = (word >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + len(known) + 1
                found = np.unique(text * size + np.where(known[at] == word, at, bucket)) % size
                np.add.at(total, found, 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": some, "n": total[some]})

    counts = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[counts["word"].to_numpy()] = counts["n"].to_numpy()
    return int(out[len(vocabulary)]), out[: len(vocabulary)], out[len(vocabulary) + 1 :]


def groups_by_length(lengths: np.ndarray) -> list[np.ndarray]:
    """Passages in groups of at most ``DIRECTIONS``, the longest less than twice the shortest or ``LEAST_WINDOW``."""
    order = np.argsort(lengths, kind="stable")
    out = []
    while len(order):
        fit = np.searchsorted(lengths[order], 2 * max(lengths[order[0]], LEAST_WINDOW))
        out.append(order[: min(fit, DIRECTIONS)])
        order = order[len(out[-1]) :]
    return out


def directions(passages: DataFrame, weights: int, rank: int) -> np.ndarray:
    """The leading right singular vectors of a matrix whose rows are in ``passages``.

    Rows have ``columns`` and ``values``.  A random start is multiplied by the
    matrix and its transpose, each partition doing its own rows, and made
    orthogonal again, a few times.
    """
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((weights, rank)))[0]
    for _ in range(POWER_STEPS):
        shared = passages.sparkSession.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(shared.value)
            for batch in batches:
                for columns, values in zip(batch["columns"].to_pylist(), batch["values"].to_pylist()):
                    total[columns] += np.outer(values, np.array(values) @ shared.value[columns])
            yield pa.RecordBatch.from_pydict({"product": [total.tobytes()]})

        parts = passages.mapInArrow(multiply, "product binary").toLocalIterator()
        basis = np.linalg.qr(reduce(np.add, (np.frombuffer(p.product).reshape(weights, rank) for p in parts)))[0]
        shared.unpersist()
    return basis


def common_subsequence(left: list, right: list) -> int:
    """Length of the longest common subsequence, one machine word of ``left`` at a time."""
    places: dict = {}
    for i, x in enumerate(left):
        places[x] = places.get(x, 0) | (1 << i)
    row = full = (1 << len(left)) - 1
    for x in right:
        met = row & places.get(x, 0)
        row = ((row + met) | (row - met)) & full
    return len(left) - row.bit_count()


def _search(docs: DataFrame, benchmark: pd.DataFrame) -> DataFrame:
    spark = docs.sparkSession
    items = _split(benchmark.text)
    vocabulary = np.unique(np.concatenate(items))
    total, frequency, buckets = count_documents(docs, vocabulary)
    idf, outside = (np.log((total + 1) / (np.minimum(n, total) + 1)) + 0.1 for n in (frequency, buckets))
    columns = [np.searchsorted(vocabulary, words) for words in items]
    groups = []
    for group in groups_by_length(np.array([len(c) for c in columns])):
        own = np.unique(np.concatenate([columns[i] for i in group]))
        vectors = []
        for i in group:
            distinct, n = np.unique(columns[i], return_counts=True)
            values = n * idf[distinct]
            vectors.append((np.searchsorted(own, distinct).tolist(), (values / np.linalg.norm(values)).tolist()))
        rows = spark.createDataFrame(vectors, "columns array<int>, values array<double>")
        basis = directions(rows, len(own), min(DIRECTIONS, len(group), len(own)))
        latent = np.stack([np.array(v) @ basis[c] for c, v in vectors])
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        place = np.full(len(vocabulary) + 1, -1, np.int32)
        place[own] = np.arange(len(own))
        window = max(len(columns[group[0]]), LEAST_WINDOW)
        groups.append((group, window, place, (basis * idf[own, None]).astype(np.float32), latent.T.astype(np.float32)))

    if "answer" in benchmark:
        given = [np.searchsorted(vocabulary, w) if np.isin(w, vocabulary).all() else None for w in _split(benchmark.answer.fillna(""))]
    else:
        given = [None] * len(items)
    answers = [
        set(a.tolist()) if a is not None and len(a) else set(c[np.argsort(-idf[c], kind="stable")][:ANSWER_WORDS].tolist())
        for a, c in zip(given, columns)
    ]
    shared = spark.sparkContext.broadcast(
        (vocabulary, idf**2, outside**2, groups, [c.tolist() for c in columns], answers)
    )
    ids = benchmark.item_id.tolist()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, squared, outside_squared, groups, sequences, wanted = shared.value
        for batch in batches:
            out, at = [], 0
            for block in blocks(batch["text"]):
                text, word = words_of(block)
                column = np.searchsorted(known, word).clip(max=len(known) - 1)
                column[known[column] != word] = -1
                squares = np.where(column >= 0, squared[column], outside_squared[word >> np.uint64(64 - BUCKET_BITS)])
                for group in groups:
                    for doc, item, cosine, share in _matches(text, column, squares, *group, sequences, wanted):
                        out.append((batch["doc_id"][at + doc].as_py(), ids[item], cosine, share))
                at += block.n
            doc, item, cosine, share = zip(*out) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(item, pa.int64()), pa.array(cosine, pa.float64()), pa.array(share, pa.float64())],
                ["doc_id", "item_id", "cosine", "overlap"],
            )

    def _matches(text, column, squares, group, width, place, project, passages, sequences, wanted):
        if not len(text):
            return []
        own, step = place[column], width // 2
        known_sum = np.concatenate([[0], np.cumsum(np.where(own >= 0, squares, 0))])
        all_sum = np.concatenate([[0], np.cumsum(squares)])
        edges = np.searchsorted(text, np.arange(text[-1] + 2))
        lengths = np.diff(edges)
        n = np.where(lengths > 0, np.maximum(-(-(lengths - width) // step), 0) + 1, 0)
        owner = np.repeat(np.arange(len(n)), n)
        first = edges[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * step
        last = np.minimum(first + width, edges[owner + 1])
        # A projection is no longer than the part of a window that the passages' words make up.
        possible = known_sum[last] - known_sum[first] >= COSINE**2 * (all_sum[last] - all_sum[first])
        owner, first, last = owner[possible], first[possible], last[possible]
        best: dict = {}
        for some in np.array_split(np.arange(len(first)), len(first) // 2_000 + 1):
            inside = first[some][:, None] + np.arange(width)
            valid = inside < last[some][:, None]
            c = np.where(valid, own[np.minimum(inside, len(own) - 1)], -1)
            window = np.zeros((len(some), project.shape[1]), np.float32)
            for k in range(width):
                window += np.where(c[:, k : k + 1] >= 0, project[c[:, k]], 0)
            norm = np.sqrt(all_sum[last[some]] - all_sum[first[some]])
            cosine = window @ passages / norm[:, None]
            for w, item in zip(*np.nonzero(cosine >= COSINE)):
                doc, passage = int(owner[some[w]]), int(group[item])
                sequence = sequences[passage]
                low = max(first[some[w]] - len(sequence), edges[doc])
                region = column[low : min(last[some[w]] + len(sequence), edges[doc + 1])].tolist()
                if len(wanted[passage] & set(region)) < ANSWER_SHARE * len(wanted[passage]):
                    continue
                share = common_subsequence(sequence, region) / len(sequence)
                if share >= SUBSEQUENCE:
                    key = (doc, passage)
                    best[key] = max(best.get(key, (0.0, 0.0)), (share, float(cosine[w, item])))
        return [(doc, item, cosine, share) for (doc, item), (share, cosine) in best.items()]

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id bigint, item_id bigint, cosine double, overlap double")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold or paraphrase a passage: doc_id, item_id, cosine and overlap.

    ``benchmark`` has item_id, text and optionally answer.  Null texts and texts
    without words match nothing.  Repeated rows give repeated matches.
    """
    wanted = ["item_id", "text", *(c for c in benchmark.columns if c == "answer")]
    rows = benchmark.select(*wanted).where(F.regexp_count("text", F.lit("[A-Za-z0-9\\u0080-\\uffff]")) > 0)
    found = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, cosine double, overlap double")
    done = 0
    while True:
        # Passes go by place in this order, as several passages can share an item_id.
        some = rows.orderBy(*wanted).offset(done).limit(PASSAGES_AT_ONCE).toPandas()
        if some.empty:
            return found
        done += len(some)
        found = found.unionByName(_search(docs, some))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
