"""Secret scans: known credential forms, and strings too random to be prose.

Three patterns find assigned passwords, access keys and long hexadecimal
strings.  Any other run of key-like characters is a candidate: a window slides
over it, the counts of its characters are updated as it moves, and the run is
reported if the Shannon entropy of some window is higher than its character
class allows.  An allow list keeps known harmless forms out.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.tables import read

#: Kind, a cheap test for texts that may hold one, the pattern, and the group and length it must reach.
PATTERNS = [
    (
        "assign",
        r"(?i)password|passwd|secret|token|api_?key",
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    ("access", r"AKIA", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24}", r"[0-9a-f]{24,}", 0, 24),
]
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Bits per character that a window of each character class must exceed.
CLASSES = [("digits", r"[0-9]+", math.inf), ("hexadecimal", r"[0-9A-Fa-f]+", 3.0), ("base64", r".+", 3.7)]
#: Identifiers of 8-4-4-4-12 digits, paths and joined words, and runs without both letters and digits.
ALLOWED = r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|([A-Za-z]+|[0-9]+)([/_=+-]+([A-Za-z]+|[0-9]+))*[/_=+-]*"

SPANS = "n_assign bigint, n_access bigint, n_hex bigint, n_entropy bigint, base_sha256 string, spans string"


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits per character, of any window of ``text``."""
    bits = [c * math.log2(c) if c else 0.0 for c in range(window + 1)]
    counts = Counter(text[:window])
    total = sum(bits[c] for c in counts.values())
    lowest = total
    for gone, new in zip(text, text[window:]):
        if gone != new:
            total += bits[counts[gone] - 1] - bits[counts[gone]] + bits[counts[new] + 1] - bits[counts[new]]
            counts[gone] -= 1
            counts[new] += 1
            lowest = min(lowest, total)
    size = min(len(text), window)
    return math.log2(size) - lowest / size if size else 0.0


def is_random(candidate: str) -> bool:
    if re.fullmatch(ALLOWED, candidate):
        return False
    limit = next(bits for _, form, bits in CLASSES if re.fullmatch(form, candidate))
    return highest_entropy(candidate) > limit


def find_spans(text: str, kinds: list[bool]) -> dict:
    """All findings in a text; ``kinds`` says which patterns, and last candidates, may occur."""
    base = []
    for order, (kind, _, pattern, group, least) in enumerate(PATTERNS):
        if kinds[order]:
            base += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    base.sort()
    more = []
    if kinds[-1]:
        taken = [(s, e) for s, _, _, e in base]
        more = [
            (m.start(), len(PATTERNS), "entropy", m.end())
            for m in re.finditer(CANDIDATE, text)
            if not any(s < m.end() and m.start() < e for s, e in taken) and is_random(m[0])
        ]
    join = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    found = Counter(kind for _, _, kind, _ in base + more)
    return {f"n_{k}": found[k] for k in ("assign", "access", "hex", "entropy")} | {
        "base_sha256": hashlib.sha256(join(base).encode()).hexdigest(),
        "spans": join(sorted(base + more)),
    }


def secrets(text: Column) -> Column:
    """A struct per text: findings by kind and their spans in code points, end exclusive.

    A null text counts as empty.  ``base_sha256`` covers the pattern findings alone.
    """
    fields = [pa.field(f.split()[0], pa.int64() if "bigint" in f else pa.string()) for f in SPANS.split(", ")]

    def scan(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        tests = [test for _, test, *_ in PATTERNS] + [CANDIDATE]
        kinds = np.array([pc.match_substring_regex(texts, t).to_numpy(zero_copy_only=False) for t in tests]).T
        nothing = find_spans("", [False] * len(tests))
        found = [find_spans(t.as_py(), k) if k.any() else nothing for t, k in zip(texts, kinds)]
        return pa.array(found, pa.struct(fields))

    scan.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scan, SPANS).asNondeterministic()(text)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    return read(spark, folder, "documents").select("doc_id", secrets(F.col("text")).alias("s")).select("doc_id", "s.*")
