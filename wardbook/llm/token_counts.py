"""Token counts of whole texts without a shuffle of their words.

Texts are cut into the pieces that the tokenizer encodes one by one.  A compact
table of frequent pieces and their token counts goes to every executor; a piece
that it lacks is encoded once per worker and remembered.  The table only saves
time: the counts are those of the tokenizer itself.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardbook.llm.tables import read, stored

TOKEN_LIMIT = 512
#: The share of all pieces from which a piece is in the table.
FREQUENT = 1e-5
#: A task that met a piece fewer times does not report it: encoding it costs little there.
REPORTED_FROM = 16
WORKER_CACHE_PIECES = 500_000
#: The published split pattern of byte-level BPE.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters whose classes are the same in every Unicode version and library.
#: A text with others, or with a special token, goes to the tokenizer whole.
UNUSUAL = r"[^\t\n\r -~¡-¬®-ſ–—‘-„…€]|<\|"
COUNTED = pa.schema([("piece", pa.string()), ("n", pa.int64())])


def frequent_pieces(docs: DataFrame, tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of the pieces that make up ``FREQUENT`` of all pieces, so of 1 / ``FREQUENT`` at most.

    A frequent piece is frequent in some task, so tasks report no others.  In a small
    task every piece makes up that share, so it must also occur ``REPORTED_FROM`` times.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, found, total = regex.compile(PIECES), Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                some = pieces.findall(text.as_py() or "")
                found.update(some)
                total += len(some)
                if len(found) > WORKER_CACHE_PIECES:
                    found = Counter({p: n for p, n in found.items() if n >= FREQUENT * total})
        often = {p: n for p, n in found.items() if n >= max(FREQUENT * total, REPORTED_FROM)}
        yield pa.RecordBatch.from_pydict({"piece": [None, *often], "n": [total, *often.values()]}, COUNTED)

    counts = stored(docs.select("text").mapInArrow(count, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n")), "pieces")
    total = counts.where("piece IS NULL").agg(F.sum("n")).first()[0] or 0
    often = counts.where(F.col("piece").isNotNull() & (F.col("n") >= FREQUENT * total)).toArrow()
    pieces = [p for p in often["piece"].to_pylist() if not regex.search(UNUSUAL, p)]
    return {p: len(e) for p, e in zip(pieces, tokenizer.encode_batch(pieces, add_special_tokens=False))}


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``_n_tokens``, the tokens of ``text`` without added special ones.

    ``tokenizer_file`` is a byte-level BPE in the format of the tokenizers
    library; Spark ships it to the executors.  A null or empty text has none.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(frequent_pieces(docs, Tokenizer.from_file(tokenizer_file)))
    spark.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    @F.arrow_udf("bigint")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_file(SparkFiles.get(name))
        pieces, unusual, known, own = regex.compile(PIECES), regex.compile(UNUSUAL), table.value, {}

        def length(text: str) -> int:
            return len(tokenizer.encode(text, add_special_tokens=False))

        def count(text: str | None) -> int:
            if not text:
                return 0
            if unusual.search(text):
                return length(text)
            found = pieces.findall(text)
            counts = list(map(known.get, found))
            total = 0
            for i, n in enumerate(counts):
                if n is None:
                    piece = found[i]
                    n = own.get(piece)
                    if n is None:
                        if len(own) >= WORKER_CACHE_PIECES:
                            own.clear()
                        n = own[piece] = length(piece)
                total += n
            return total

        for batch in batches:
            yield pa.array((count(t.as_py()) for t in batch), pa.int64())

    return docs.withColumn("_n_tokens", tokens("text"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    The tokenizer is the file ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.col("_n_tokens").alias("n_tokens"),
        (F.col("_n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
