"""Array arithmetic over the UTF-8 bytes of many texts at once.

Python functions of this package get Arrow batches of texts.  ``blocks`` cuts a
batch into blocks of about 256 KB, and ``TextBlock`` finds words, lines and
characters in a block and hashes any spans of it, without a Python loop over
texts or words.  A text is never cut: one longer than a block is a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Hashes take up to 50 bytes of memory for each byte of a block.
BLOCK_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0xD1342543DE82EF95


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.cumprod(p, dtype=np.uint64)


class TextBlock:
    """``data`` holds the bytes of all texts; text i is ``data[starts[i]:starts[i + 1]]``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data, self.starts, self.n = data, starts, len(starts) - 1
        self._sums: np.ndarray | None = None
        self._unshift: np.ndarray | None = None

    def lowered(self) -> TextBlock:
        """The same texts with A to Z in lower case."""
        upper = (self.data >= 65) & (self.data <= 90)
        return TextBlock(self.data + upper.astype(np.uint8) * np.uint8(32), self.starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def count(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending ``positions`` lie in each text."""
        return np.diff(np.searchsorted(positions, self.starts))

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of marked bytes that stay within a text."""
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = self.starts[(self.starts > 0) & (self.starts < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Runs of bytes other than the space and the ASCII controls 9 to 13."""
        return self.runs((self.data != 32) & ((self.data < 9) | (self.data > 13)))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the parts between line feeds, empty ones included."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.starts[:-1], feeds + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.starts[1:], feeds]), kind="stable")
        return starts, ends

    def characters(self) -> np.ndarray:
        """Positions at which a character starts."""
        return np.flatnonzero((self.data & 0xC0) != 0x80)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span; equal bytes have equal hashes in every block."""
        if self._sums is None:
            n = len(self.data)
            values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(values[self.data] * powers(BASE, n), out=self._sums[1:])
            self._unshift = powers(pow(BASE, -1, 1 << 64), n + 1)
        return mix((self._sums[ends] - self._sums[starts]) * self._unshift[starts] + (ends - starts).astype(np.uint64))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Whole texts in blocks of about ``size`` bytes; a null counts as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
        yield TextBlock(data[at[i] : at[j]], at[i : j + 1] - at[i])
        i = j


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def struct_of(blocks_: Iterator[dict[str, np.ndarray | pa.Array]], schema: pa.StructType) -> pa.Array:
    """One struct array out of the columns that each block gives."""
    parts = [
        pa.StructArray.from_arrays([pa.array(b[f.name], type=f.type) for f in schema], fields=list(schema))
        for b in blocks_
    ]
    return pa.concat_arrays(parts) if parts else pa.array([], type=schema)


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column: the first ``counts[0]`` values, then the next ``counts[1]``, and so on."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def struct_udf(
    measure: Callable[[TextBlock], dict], schema: pa.StructType, size: int = BLOCK_BYTES
) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to structs that works block by block."""

    def apply(texts: pa.Array) -> pa.Array:
        return struct_of((measure(b) for b in blocks(texts, size)), schema)

    return apply
