"""Mixing, and the whole way from documents to shards."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.corpus import frame, prose, rows, words
from wardbook.llm import mixing


def test_sources_come_near_their_targets(spark):
    got = mixing.mix(spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")).toPandas()
    assert (got["taken"] <= 2 * got["size"]).all()
    by_source = got.groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (by_source.taken - by_source.target).abs().max() < 0.03 * by_source.target.min()
    assert by_source.target.sum() == pytest.approx(1.5 * got["size"].sum())
    assert (by_source.target <= 2 * by_source.source_size + 1e-6).all()


def test_tiny_sources_beside_a_huge_one_reach_their_targets(spark):
    sizes = [("huge", 900)] * 60 + [("small", 30)] * 5 + [("tiny", 7)] * 2
    data = [(i, "word " * n, source, *[7] * 12) for i, (source, n) in enumerate(sizes)]
    got = mixing.mix(frame(spark, data), slots=64).toPandas()
    by_source = got.groupby("source").agg({"taken": "sum", "target": "first"})
    assert len(by_source) == 3 and (by_source.taken - by_source.target).abs().max() <= 0.5
    assert (got["taken"] <= 2 * got["size"]).all()


def test_every_stretch_of_the_mix_is_near_the_weights(spark):
    data = [(i, "word " * (20 + i % 50), "abc"[i % 3], *[7] * 12) for i in range(3_000)]
    got = mixing.mix(frame(spark, data), slots=4_096).toPandas()
    filled = got[["source", "target", "slots"]].explode("slots").dropna().drop_duplicates(["slots"]).sort_values("slots")
    weights = got.groupby("source").target.first() / got.groupby("source").target.first().sum()
    for start in range(0, len(filled) - 250, 250):
        shares = filled.source.iloc[start : start + 250].value_counts(normalize=True)
        assert (shares.reindex(weights.index, fill_value=0) - weights).abs().max() < 0.03


def test_mix_of_odd_rows(spark):
    got = mixing.mix(frame(spark)).collect()
    assert sorted(r["size"] for r in got) == sorted(len(words(r[1])) for r in rows())
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixing.mix(frame(spark)).collect()), key=repr)
    assert mixing.mix(frame(spark, [])).count() == 0


def test_every_stage_takes_odd_and_empty_tables(spark):
    folder = data_dir("sf0.001")
    for data in (None, []):
        for _, stage in corpus_pipeline.STAGES:
            kept = stage(spark, frame(spark, data), folder)
            assert kept.columns[:15] == frame(spark).columns
            assert kept.count() >= 0


def test_pipeline_keeps_documents_and_shards_them(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "shard"]
    assert out.select("doc_id").distinct().count() > 0.5 * docs.count()
    assert out.select(*docs.columns).subtract(docs).count() == 0


def test_repeats_and_leaks_go_with_or_without_an_id(spark):
    folder = data_dir("sf0.001")
    passage = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first().text
    texts = [(1, prose(1, 90)), (1, prose(1, 90)), (None, prose(2, 90)), (None, prose(2, 90)), (None, prose(3, 90)), (7, prose(3, 90) + " end")]
    texts += [(None, prose(4, 80) + "\n" + passage), (8, prose(5, 80) + "\n" + passage), (9, prose(6, 80))]
    docs = frame(spark, [(i, t, "a", *[7] * 12) for i, t in texts])
    once = corpus_pipeline.near_duplicates(spark, docs, folder)
    assert sorted(r.text[:20] for r in once.collect()) == sorted(prose(k, 9)[:20] for k in range(1, 7))
    clean = corpus_pipeline.benchmark_leaks(spark, docs, folder)
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t in texts if passage not in t)
