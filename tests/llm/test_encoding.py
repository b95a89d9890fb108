"""BPE encoding and decoding against the tokenizers library and a plain merge loop."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tests.llm.corpus import frame, rows
from wardbook.llm import word_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_texts_are_those_of_the_library(spark):
    pieces = ["the", "ing", "aa", "ab" * 5, "'s", "'LL", " ", "\n", "\x1c", "1", "²", "!!", "<|", "<|endoftext|>", "İ", "ß", "ΑΣ", "日本", "é", "­", "😀"]
    rnd = random.Random(1)
    odd = ["".join(rnd.choices(pieces, k=rnd.randint(0, 60))) for _ in range(2_000)]
    odd += ["a" * 5_000, "".join(rnd.choices("abcdefghinrst", k=20_000)), "<|startoftext|>" * 3]
    data = rows() + [(100 + i, text, None, *[7] * 12) for i, text in enumerate(odd)]
    known = Tokenizer.from_file(FILE)
    got = word_bpe.round_trip(frame(spark, data), FILE).collect()
    assert len(got) == len(data)
    texts = {d[0]: d[1] or "" for d in data}
    for row in got:
        want = known.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == want
        assert row.decoded == known.decode(want, skip_special_tokens=False)
    assert word_bpe.round_trip(frame(spark, []), FILE).count() == 0


def test_a_round_trip_takes_one_python_step(spark):
    """Two steps in a row would hold two Python workers for each task."""
    data = frame(spark)
    coded = word_bpe.round_trip(data, FILE)
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    vocab = word_bpe.vocabulary(FILE)
    apart = data.select("doc_id", word_bpe.encode(F.col("text"), vocab, spark).alias("ids"))
    apart = apart.withColumn("decoded", word_bpe.decode(F.col("ids"), vocab, spark))
    assert sorted(map(repr, coded.collect())) == sorted(map(repr, apart.collect()))


def test_every_document_is_encoded(spark):
    known = Tokenizer.from_file(FILE)
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").toPandas()
    want = {i: len(known.encode(t or "", add_special_tokens=False).ids) for i, t in zip(docs.doc_id, docs.text)}
    assert {r.doc_id: r.n_tokens for r in word_bpe.encoded_documents(spark, data_dir("sf0.01")).collect()} == want


def test_unknown_and_missing_ids_are_left_out_of_the_text(spark):
    ids = spark.createDataFrame([([320, -1, 10**6, 49407],), ([],), (None,)], "ids array<int>")
    texts = [r[0] for r in ids.select(word_bpe.decode(F.col("ids"), word_bpe.vocabulary(FILE), spark)).collect()]
    assert texts == ["a</w> <|endoftext|>", "", ""]


def plain_merge(word: list[int], merges: dict) -> list[int]:
    while True:
        found = [(merges[p][0], i) for i, p in enumerate(zip(word, word[1:])) if p in merges]
        if not found:
            return word
        _, i = min(found)
        word = [*word[:i], merges[word[i], word[i + 1]][1], *word[i + 2 :]]


@pytest.mark.parametrize("seed", range(20))
def test_rounds_merge_as_one_pair_at_a_time_would(seed):
    """Also for merges in an order that lets a result merge before its parts' other copies do."""
    rnd = random.Random(seed)
    pairs = rnd.sample([(a, b) for a in range(9) for b in range(9)], 40)
    merges = {p: (rank, rnd.randrange(3, 9)) for rank, p in enumerate(pairs)}
    order = sorted(merges)
    soonest = {s: min((r for p, (r, _) in merges.items() if s in p), default=10**6) for s in range(9)}
    table = word_bpe.Merges(
        np.array([a << 32 | b for a, b in order]),
        np.array([merges[p][0] for p in order], np.int32),
        np.array([merges[p][1] for p in order], np.int32),
        np.array([soonest[merges[p][1]] < merges[p][0] for p in order]),
    )
    words = [[rnd.randrange(3) for _ in range(rnd.randint(1, 30))] for _ in range(200)]
    got, lengths = table.apply(np.array(sum(words, []), np.int32), np.array([len(w) for w in words]))
    want = [plain_merge(w, merges) for w in words]
    assert lengths.tolist() == [len(w) for w in want]
    assert got.tolist() == sum(want, [])
