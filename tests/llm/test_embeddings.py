"""Whitening and hard negatives against plain versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardbook.llm import hard_negatives, whitening
from wardbook.llm.vectors import fixed_point

SCHEMA = "vec_id bigint, label int, x array<bigint>, n bigint, place int, score bigint, block int, windows int"


def vectors(spark, data):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, *[7] * 5) for r in data], SCHEMA)


def clusters(seed=0, n=900, d=12):
    """Whole-number vectors in clusters, with exact copies and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, d)) * 60
    x = np.floor(centres[rng.integers(0, 8, n)] + rng.normal(size=(n, d)) * 25).astype(int)
    x[n // 2 : n // 2 + n // 3] = x[0]
    data = [(3 * i - 30, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(x)]
    odd = [(9001, None, x[1].tolist()), (9002, 1, None), (9003, 1, []), (9004, 1, [1, 2]), (None, 2, x[2].tolist())]
    return data + odd + data[5:9]


def test_fixed_point_drops_vectors_with_missing_or_endless_entries(spark):
    data = [([0.5, -0.01],), ([1.0, None],), ([math.nan],), ([math.inf],), ([],), (None,), ([1e30, -1e30],)]
    got = [r[0] for r in spark.createDataFrame(data, "v array<float>").select(fixed_point(F.col("v"), 64)).collect()]
    assert got == [[32, -1], None, None, None, None, None, [1 << 26, -(1 << 26)]]


@pytest.mark.parametrize("far", [0, 1_000_000])
def test_whitening_matches_a_plain_covariance(spark, far):
    data = [(i, k, x and [far + v for v in x]) for i, k, x in clusters()]
    got = whitening.whiten(vectors(spark, data), 5).toPandas()
    kept = [(i, x) for i, _, x in data if x and len(x) == 12]
    assert sorted(got.vec_id.dropna()) == sorted(i for i, _ in kept if i is not None for _ in range(5))
    fit = np.unique([x for _, x in kept], axis=0)
    n, total = len(fit), [int(s) for s in fit.sum(axis=0)]
    exact = {i: sum((n * v - s) ** 2 for v, s in zip(x, total)) for i, x in kept}
    assert set(got.n) == {n}
    assert all(exact[i] == v for i, v in zip(got.vec_id, got.deviation) if not np.isnan(i))
    values, basis = np.linalg.eigh(np.cov((fit - fit.mean(axis=0)).T, bias=True))
    assert got.identity_error.max() < 1e-9
    by_id = dict((i, np.array(x)) for i, x in kept)
    for k in range(1, 6):
        part = got[(got.component == k) & got.vec_id.notna()]
        want = np.array([(by_id[i] - fit.mean(axis=0)) @ basis[:, -k] / math.sqrt(values[-k]) for i in part.vec_id])
        sign = np.sign(want[0] * part.whitened.iloc[0])
        assert np.allclose(part.whitened, sign * want, atol=1e-6)
        assert np.allclose(part.explained, values[-k] / values.sum(), rtol=1e-9)


def test_whitening_without_spread_and_with_huge_entries(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, 1, [3, 4]), (2, 1, [3, 4])])).count() == 0
    huge = whitening.whiten(vectors(spark, [(i, 1, [(1 << 62) * (i % 2) // 8, i]) for i in range(6)])).collect()
    assert {r.deviation for r in huge} == {None}
    assert max(r.identity_error for r in huge) < 1e-4


def plain_negatives(data, anchors):
    first = {}
    for i, label, x in data:
        if i is not None and label is not None and x and len(x) == 12:
            first[i] = min(first.get(i, (label, x)), (label, x))
    out = set()
    for a in anchors & set(first):
        scores = sorted((-int(np.dot(first[a][1], x)), i) for i, (_, x) in first.items() if i != a)
        same = [(s, i) for s, i in scores if first[i][0] == first[a][0]][:5]
        for s, p in same:
            other = [(t, i) for t, i in scores if first[i][0] != first[a][0] and 50 * -s <= 100 * -t <= 95 * -s][:3]
            out |= {(a, p, k + 1, i, -s, -t) for k, (t, i) in enumerate(other)}
    return out


@pytest.mark.parametrize(("seed", "scale", "rows", "group"), [(0, 1, 65_536, 8_192), (1, 1, 200, 40), (2, 2_000, 300, 500), (3, 400_000, 300, 500)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, seed, scale, rows, group):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", group)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    data = [(i, k, x and [scale * v for v in x]) for i, k, x in clusters(seed)]
    # Another vector under an id that exists.
    data.append((data[20][0], 0, [scale] * 12))
    table = vectors(spark, data)
    chosen = {i for i, *_ in data if i is not None and i % 5 == 0}
    got = hard_negatives.mine(table, table.where("vec_id % 5 = 0")).collect()
    assert len(got) == len(set(got)) > 100
    assert {tuple(r) for r in got} == plain_negatives(data, chosen)


def test_hard_negatives_of_few_rows(spark):
    assert hard_negatives.mine(vectors(spark, []), vectors(spark, [])).count() == 0
    two = vectors(spark, [(0, 1, [5, 5]), (1, 1, [4, 4]), (2, 2, [3, 3])])
    assert [tuple(r) for r in hard_negatives.mine(two, two.where("vec_id = 0")).collect()] == [(0, 1, 1, 2, 40, 30)]
    assert hard_negatives.mine(two, two.where("vec_id = 2")).count() == 0
