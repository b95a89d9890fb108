"""Operators that compare documents with each other, against brute force."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import frame, prose, rows, words
from wardbook.llm import decontamination, line_dedup, near_dedup, suffix_dedup
from wardbook.llm.components import connected_components
from wardbook.llm.tables import with_copy


def shingles(text):
    low = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(text)]
    return {tuple(low[i : i + 5]) for i in range(max(len(low) - 4, 1))} if low else set()


def test_near_duplicate_groups(spark):
    sets = [(r[0], shingles(r[1])) for r in rows() if r[0] is not None]
    component = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = near_dedup.near_duplicates(frame(spark)).collect()
    assert len(got) == len(rows())
    assert {(r.doc_id, r.component_id) for r in got if r.doc_id is not None} == set(component.items())
    assert sorted(r.n_shingles for r in got) == sorted(len(shingles(r[1])) for r in rows())
    assert near_dedup.near_duplicates(frame(spark, [])).count() == 0


def test_close_pairs_inside_a_template_family(spark):
    """Nearly all are unlike the family's first document, and some are like each other."""
    template, texts = prose(300, 200), []
    for i in range(150):
        own = prose(400 + i, 42)
        texts += [f"{template} {own}"] if i % 3 else [f"{template} {own}", f"{template} {' '.join(own.split()[:14])} {prose(700 + i, 28)}"]
    sets = [shingles(t) for t in texts]
    component = list(range(len(sets)))
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    assert 100 < len(set(component)) < len(sets)
    data = [(i, t, "a", *[7] * 12) for i, t in enumerate(texts)]
    got = near_dedup.near_duplicates(frame(spark, data)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component))


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(900, 901), (5, 5)], "a bigint, b bigint"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 301)} | {901: 900}


def without_repeats(data):
    """Every 100-byte string that starts earlier is removed, string by string."""
    documents = [(r[0] if r[0] is not None else 1 << 62, r[1] or "") for r in data]
    first, out = {}, []
    for i, text in documents:
        raw = text.encode()
        for p in range(len(raw) - 99):
            first[raw[p : p + 100]] = min(first.get(raw[p : p + 100], (i, p)), (i, p))
    for i, text in documents:
        raw = text.encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if first[raw[p : p + 100]] < (i, p):
                gone[p : p + 100] = b"x" * 100
        out.append((text, bytes(b for b, g in zip(raw, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("group_most", [500, 2])
def test_repeated_passages_are_removed(spark, monkeypatch, group_most):
    """Also when nearly every group is too large and has to be cut."""
    monkeypatch.setattr(suffix_dedup, "GROUP_MOST", group_most)
    shared = prose(20, 30)
    data = rows() + [(100 + i, prose(30 + i, 20 + i) + shared + prose(60 + i, 25), "a", *[7] * 12) for i in range(8)]
    got = suffix_dedup.drop_repeated_passages(frame(spark, data)).collect()
    assert sorted((r.text, bytes(r.kept)) for r in got) == without_repeats(data)
    for r in got:
        raw = r.text.encode()
        for s in reversed(r.removed):
            raw = raw[: s.start] + raw[s.end :]
        assert raw == bytes(r.kept)


def test_passages_of_rows_that_share_an_id_or_have_none(spark):
    """Hundreds of each, some equal: only what occurs at an earlier place goes."""
    shared = prose(20, 30)
    texts = [prose(1000 + i, 25) + (f" {i}" * (i % 7) + shared if i % 5 == 0 else "") for i in range(500)]
    data = [(None if i % 2 else i % 3, t, "a", *[7] * 12) for i, t in enumerate(texts + texts[:40])]
    got = suffix_dedup.drop_repeated_passages(frame(spark, data)).collect()
    assert sorted((r.text, bytes(r.kept)) for r in got) == without_repeats(data)


def test_no_passages_in_an_empty_table(spark):
    assert suffix_dedup.drop_repeated_passages(frame(spark, [])).count() == 0


def test_lines_one_word_apart_repeat(spark):
    lines = ["a b c d e f", "a b c d e f", "a b x d e f", "a b c d e", "a b c d e f g h", "short one", "short two", "short  one", ""]
    data = [(3, "\n".join(lines[:4]), "a", *[7] * 12), (4, "\n".join(lines[4:]), "a", *[7] * 12), (5, None, "a", *[7] * 12)]
    got = {(r.doc_id, r.line): (r.first_doc_id, r.first_line) for r in line_dedup.repeated_lines(frame(spark, data)).collect()}
    assert got == {(3, 1): (3, 0), (3, 2): (3, 0), (3, 3): (3, 0), (4, 3): (4, 1)}
    assert line_dedup.repeated_lines(frame(spark)).count() > 0
    assert line_dedup.repeated_lines(frame(spark, [])).count() == 0


def test_lines_of_rows_that_share_an_id(spark):
    """Against a comparison of each line with all before it."""
    rnd = random.Random(3)
    pool = [prose(i, 7).split() for i in range(60)]

    def line():
        words_ = list(rnd.choice(pool))
        words_[rnd.randrange(7)] = rnd.choice(["x", "y", words_[0]])
        return " ".join(words_)

    texts = ["\n".join(line() for _ in range(rnd.randint(1, 6))) for _ in range(40)]
    data = [(-7 + i % 2, t, "a", *[7] * 12) for i, t in enumerate(texts)] + [(5, texts[0], "a", *[7] * 12)] * 3
    order = {(r.doc_id, r.text): r.copy for r in with_copy(frame(spark, data)).collect()}
    assert len(set(order.values())) == len(order)
    got = line_dedup.repeated_lines(frame(spark, data)).collect()
    lines, expected = [], []
    for doc, copy, text in sorted((d, c, t) for (d, t), c in order.items()):
        for i, one in enumerate(text.split("\n")):
            lines.append(((doc, copy, i), one.split()))
    for j, (at, one) in enumerate(lines):
        if any(line_dedup.one_edit_apart(one, other) for _, other in lines[:j]):
            expected += [(at[0], at[2])] * (3 if at[0] == 5 else 1)
    assert sorted((r.doc_id, r.line) for r in got) == sorted(expected)
    assert all((r.first_doc_id, r.first_line) in {(at[0], at[2]) for at, _ in lines} for r in got)


def test_benchmark_passages_and_paraphrases_are_found(spark):
    items = [(i, prose(200 + i, 40)) for i in range(30)] + [(98, None), (99, "...")]
    changed = items[4][1].split()
    changed[5], changed[17] = "other", "words"
    data = rows() + [
        (50, prose(80, 100) + " " + items[3][1] + " " + prose(81, 100), "a", *[7] * 12),
        (51, prose(82, 60) + " " + " ".join(changed), "a", *[7] * 12),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.contaminated(frame(spark, data), benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(50, 3), (51, 4)}
    assert decontamination.contaminated(frame(spark, []), benchmark).count() == 0
    assert decontamination.contaminated(frame(spark), benchmark.limit(0)).count() == 0


def test_each_of_thousands_of_passages_is_found(spark):
    """Short ones too, and ones of frequent words."""
    rnd = random.Random(5)
    vocabulary = prose(900, 6_000).split()
    weights = [1 / (i + 20) for i in range(len(vocabulary))]

    def text(n):
        return " ".join(rnd.choices(vocabulary, weights, k=n))

    items = [(i, text(rnd.choice([8, 12, 20, 40, 90]))) for i in range(2_000)]
    data = [(d, " ".join(f"{text(40)} {x}" for _, x in items[d * 10 : d * 10 + 10]), "a", *[7] * 12) for d in range(200)]
    got = decontamination.contaminated(frame(spark, data), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(i // 10, i) for i, _ in items} <= {(r.doc_id, r.item_id) for r in got.collect()}


def test_passages_that_share_an_id_across_passes_are_found(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASSAGES_AT_ONCE", 2)
    items = [(7, prose(950 + i, 30)) for i in range(3)]
    data = [(i, f"{prose(960 + i, 50)} {text}", "a", *[7] * 12) for i, (_, text) in enumerate(items)]
    got = decontamination.contaminated(frame(spark, data), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(0, 7), (1, 7), (2, 7)}
