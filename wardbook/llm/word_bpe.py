"""BPE encoding and decoding of whole texts in batched merge rounds.

The distinct words of a block of texts lie in one flat array of symbols.  In each
round every word merges its pair of the lowest rank, and all words do so at once:
ranks are found by binary search over the sorted pairs.  A word leaves the array
when none of its pairs can merge.  Only arrays the size of the vocabulary are sent
to the tasks, and no text is shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardbook.llm.tables import read
from wardbook.llm.textbytes import lists

WORDS_AT_ONCE = 100_000
NEVER = np.int32(np.iinfo(np.int32).max)
#: Characters whose classes and lower case are the same in every Unicode version.
#: Texts with others are split by the tokenizers library.
UNUSUAL = r"[^\t\n\r -~¡-¬®-ſ–—‘-„…€]"


@dataclass(frozen=True)
class Merges:
    """The merges of a vocabulary, sorted by pair.

    A pair is ``left * 2**32 + right``.  ``early`` marks merges whose result can merge
    again at a lower rank; a word makes only one of those in a round.
    """

    pairs: np.ndarray
    rank: np.ndarray
    result: np.ndarray
    early: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.pairs, pair).clip(max=len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], NEVER)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of ``lengths`` symbols each until nothing merges: symbols and lengths."""
        if not len(self.pairs) or not len(symbols):
            return symbols, lengths
        by_rank = np.argsort(self.rank)
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = lowest == NEVER
            if over.any():
                done.append((word[over], symbols[over]))
                word, symbols, rank, lowest = word[~over], symbols[~over], rank[~over], lowest[~over]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == lowest)
            # Of pairs that overlap, as in "aaa", the first merges, then every other one.
            fresh = np.concatenate([[True], at[1:] != at[:-1] + 1])
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            merge = by_rank[rank[at]]
            new_word = np.concatenate([[True], word[at][1:] != word[at][:-1]])
            at, merge = (x[new_word | ~self.early[merge]] for x in (at, merge))
            symbols[at] = self.result[merge]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            at = at - np.arange(len(at))
            word, symbols, rank = word[left], symbols[left], rank[left]
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = NEVER
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(lengths))


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the letters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """All that tasks need of a tokenizer file."""

    tokens: list[str | None]
    inner: np.ndarray
    final: np.ndarray
    merges: Merges
    special: dict[str, int]
    words: str
    rules: tuple


def vocabulary(tokenizer_file: str) -> Vocabulary:
    """Read a BPE with word ends in the format of the tokenizers library.

    It must put texts in lower case, split them by one pattern, and have a token for
    every byte, as a word's last one too.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        rules = json.load(f)
    model, steps = rules["model"], (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    lower = "Lowercase" in [n["type"] for n in (rules.get("normalizer") or {}).get("normalizers", [])]
    if not (lower and [s.get("type") for s in steps] == ["Split", "ByteLevel"] and rules["decoder"] is None):
        raise ValueError(f"{tokenizer_file} is not a lower-case byte-level BPE split by one pattern")
    ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    left, right, result = (np.array([ids[x] for x in column], np.int64) for column in zip(*((a, b, a + b) for a, b in merges)))
    rank = np.arange(len(merges), dtype=np.int32)
    soonest = np.full(max(ids.values()) + 1, NEVER)
    np.minimum.at(soonest, left, rank)
    np.minimum.at(soonest, right, rank)
    pairs = (left << 32) | right
    order = np.argsort(pairs)
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    tokens: list[str | None] = [None] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in [*ids.items(), *special.items()]:
        tokens[i] = token
    letters = byte_letters()
    loaded = Tokenizer.from_file(tokenizer_file)
    return Vocabulary(
        tokens,
        np.array([ids[x] for x in letters], np.int32),
        np.array([ids[x + end] for x in letters], np.int32),
        Merges(pairs[order], rank[order], result[order].astype(np.int32), (soonest[result] < rank)[order]),
        special,
        steps[0]["pattern"]["Regex"],
        (loaded.normalizer, loaded.pre_tokenizer),
    )


def encode_words(words: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and how many each word has."""
    coded = pa.array(words, pa.string()).dictionary_encode()
    distinct = coded.dictionary
    lengths = pc.binary_length(distinct).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(distinct.cast(pa.binary()).to_pylist()), np.uint8)
    symbols = vocab.inner[data]
    symbols[ends - 1] = vocab.final[data[ends - 1]]
    for token, i in vocab.special.items():
        if (at := distinct.index(token).as_py()) >= 0:
            start = ends[at] - lengths[at]
            symbols = np.concatenate([symbols[:start], [np.int32(i)], symbols[ends[at] :]])
            ends[at:] -= lengths[at] - 1
            lengths[at] = 1
    symbols, lengths = vocab.merges.apply(symbols, lengths)
    which = coded.indices.to_numpy()
    counts = lengths[which]
    start = (np.cumsum(lengths) - lengths)[which] - (np.cumsum(counts) - counts)
    return symbols[np.repeat(start, counts) + np.arange(counts.sum())], counts


def encoder(vocab: Vocabulary) -> Callable[[pa.Array], Iterator[pa.Array]]:
    """A function that gives the ids of each text, for some texts at a time."""
    find, unusual = regex.compile(vocab.words).findall, regex.compile(UNUSUAL)
    special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocab.special, key=len, reverse=True))) + ")")
    raw = {letter: b for b, letter in enumerate(byte_letters())}

    def split(text: str) -> list[str]:
        if not unusual.search(text):
            return find(text.lower())
        normalizer, splitter = vocab.rules
        parts = splitter.pre_tokenize_str(normalizer.normalize_str(text))
        return [bytes(raw[x] for x in part).decode() for part, _ in parts]

    def words_of(text: str | None) -> list[str]:
        if not text:
            return []
        if not vocab.special or not special.search(text):
            return split(text)
        return [w for part in special.split(text) if part for w in ([part] if part in vocab.special else split(part))]

    def ids_of(texts: pa.Array) -> Iterator[pa.Array]:
        words: list[str] = []
        ends: list[int] = []
        for i, text in enumerate(texts):
            words += words_of(text.as_py())
            ends.append(len(words))
            if len(words) >= WORDS_AT_ONCE or i == len(texts) - 1:
                ids, n = encode_words(words, vocab) if words else (np.zeros(0, np.int32), np.zeros(0, np.int64))
                yield lists(ids, np.diff(np.concatenate([[0], np.cumsum(n)])[np.array([0, *ends])]))
                words, ends = [], []

    return ids_of


def written(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The tokens of each row's ids, joined by spaces."""
    flat = ids.flatten()
    known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(tokens)))
    found = tokens.take(pc.if_else(known, flat, None))
    there = found.is_valid().to_numpy(zero_copy_only=False)
    edges = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
    counts = np.diff(np.concatenate([[0], np.cumsum(there)])[edges])
    return pc.binary_join(lists(found.drop_null(), counts), " ")


def encode(text: Column, vocab: Vocabulary, spark: SparkSession) -> Column:
    """The ids of each text, without added special tokens; a null text has none.

    The string of a special token inside a text becomes that token.
    """
    shared = spark.sparkContext.broadcast(vocab)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = encoder(shared.value)
        for batch in batches:
            yield from ids_of(batch)

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, "array<int>").asNondeterministic()(text)


def decode(ids: Column, vocab: Vocabulary, spark: SparkSession) -> Column:
    """The tokens of each row's ids, joined by spaces as the vocabulary writes them.

    Special tokens are written out, and ids that the vocabulary lacks are left out.
    """
    shared = spark.sparkContext.broadcast(vocab.tokens)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(shared.value, pa.string())
        for batch in batches:
            yield written(batch, tokens)

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, "string")(ids)


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, the ``ids`` of each text and the text ``decoded`` from them.

    One function does what ``encode`` and ``decode`` do, so a task needs one Python worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_file))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of, tokens = encoder(shared.value), pa.array(shared.value.tokens, pa.string())
        for batch in batches:
            for ids in ids_of(batch):
                yield pa.StructArray.from_arrays([ids, written(ids, tokens)], ["ids", "decoded"])

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    coded = F.arrow_udf(apply, "ids array<int>, decoded string").asNondeterministic()("text")
    return docs.select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to.

    The tokenizer is the file ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.  Repeated rows are encoded like any other.
    """
    coded = round_trip(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
