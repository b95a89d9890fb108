"""Small made-up documents for the tests, odd ones among them."""

from __future__ import annotations

import random
import re

SCHEMA = (
    "doc_id bigint, text string, source string, id int, key int, size int, n int, at int, start int, "
    "kept int, component int, target int, shard int, line int, spans int"
)


def prose(seed: int, words: int, line: int = 12) -> str:
    rnd = random.Random(seed)
    out = ["".join(rnd.choices("abcdefghijklmnoprstuvwé", k=rnd.randint(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(out[i : i + line]) for i in range(0, words, line))


def rows() -> list[tuple]:
    """Copies, near copies, shared passages, nulls, empty and very long texts, repeated rows."""
    base, passage = prose(1, 120), prose(2, 60)
    edited = base.replace(base.split()[40], "changed", 1)
    texts = [
        (1, base, "b"),
        (2, base, "a"),
        (3, edited, "a"),
        (4, None, "a"),
        (5, "", None),
        (6, " \t\r\n\n ", "b"),
        (7, "one two", "c"),
        (8, "One\ttwo", "c"),
        (9, prose(3, 80) + "\n" + passage + "\n" + prose(4, 80), "c"),
        (10, passage + "\n" + prose(5, 200), None),
        (11, prose(6, 30_000), "a"),
        (12, "again and " * 300, "b"),
        (13, prose(7, 90), "a"),
        (13, prose(7, 90), "a"),
        (14, prose(9, 64).upper(), None),
        (15, "日本語 のテキスト 😀 ﷽ <|endoftext|> x\x1cy\x85z", "d"),
        (-3, passage, "d"),
        (None, prose(8, 70), "a"),
    ]
    return [(i, t, s, *[7] * 12) for i, t, s in texts]


def frame(spark, data=None):
    """The rows as a table with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0D]+", text or "")
