"""Removing repeated passages: every 100-byte string that occurred earlier goes.

Texts are thinned first.  Each 100-byte window picks one short anchor inside it
by a rule that depends on its bytes alone, so equal windows pick equal anchors,
and neighbouring windows mostly share one.  Only the stretches of text around
anchors that occur more than once can hold repeated windows.  Equal stretches
are settled by their hash.  Unequal ones with a common anchor meet in groups,
where a Burrows-Wheeler transform and a breadth-first backward extension of its
intervals find the windows that they share.  Groups too large for that are cut
by the text around the window until they are small or hold equal windows only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.tables import read, stored, with_copy
from wardbook.llm.textbytes import TextBlock, blocks, lists, mix, struct_udf

LENGTH = 100
ANCHOR = 36
#: Stretches of one anchor that may meet in one group, and stretches of all groups in one task's batch.
GROUP_MOST = 500
BATCH_STRETCHES = 4_000
#: How many neighbouring windows share a group when large groups are cut, step by step.
CUTS = (16, 4, 1)

STRETCH = pa.struct(
    [("anchor", pa.int64()), ("stretch", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("at", pa.int32())]
)
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def stretches(block: TextBlock) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """The stretches of each text, by position: text, columns of STRETCH, and whether the text had it before.

    A stretch spans neighbouring windows with the same anchor; ``at`` is the anchor's place.
    """
    n = len(block.data)
    if n < LENGTH:
        nothing = np.zeros(0, np.int64)
        return nothing, {f.name: nothing for f in STRETCH}, nothing.astype(bool)
    places = np.arange(n - ANCHOR + 1)
    grams = block.hashes(places, places + ANCHOR)
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= width:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), 2 * reach
    if reach < width:
        lowest = np.minimum(lowest[: reach - width], lowest[width - reach :])
    owner = np.repeat(np.arange(block.n), np.diff(block.starts))[: len(lowest)]
    windows = np.flatnonzero(places[: len(lowest)] + LENGTH <= block.starts[owner + 1])
    at = (lowest[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])[: len(at)])
    last = np.append(first[1:], len(at))[: len(first)] - 1
    start, end, at = windows[first], windows[last] + LENGTH, at[first]
    text = owner[start]
    stretch = mix(block.hashes(start, end) + (at - start).astype(np.uint64))
    again = np.ones(len(start), bool)
    again[np.unique(stretch ^ mix(text.astype(np.uint64)), return_index=True)[1]] = False
    origin = block.starts[text]
    columns = {
        "anchor": grams[at].view(np.int64),
        "stretch": stretch.view(np.int64),
        "start": start - origin,
        "end": end - origin,
        "at": at - origin,
    }
    return text, columns, again


def _new_stretches(block: TextBlock) -> dict:
    text, columns, again = stretches(block)
    new = ~again
    rows = pa.StructArray.from_arrays([pa.array(columns[f.name][new], f.type) for f in STRETCH], fields=list(STRETCH))
    return {"stretches": lists(rows, np.bincount(text[new], minlength=block.n))}


def common_windows(parts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes that occur more than once in ``parts``: part, offset and class.

    Rows of the sorted suffixes start as one interval.  Extending all intervals
    backward by one byte splits those whose common prefix is no longer than the
    level, so prefix lengths come in rising order; at ``length`` the search ends.
    """
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes + 1) - 1
    # Each part ends in a mark of its own, lower than any byte, so no match crosses parts.
    symbols = np.zeros(ends[-1] + 1, np.int64)
    symbols[np.setdiff1d(np.arange(len(symbols)), ends, assume_unique=True)] = (
        np.frombuffer(b"".join(parts), np.uint8).astype(np.int64) + len(parts)
    )
    symbols[ends] = np.arange(len(parts))

    rank, reach = symbols, 1
    while True:
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:] + 1
        keys = (rank << 32) | after
        rows = np.argsort(keys)
        rank = np.empty_like(rank)
        rank[rows] = np.cumsum(np.concatenate([[0], keys[rows][1:] != keys[rows][:-1]]))
        reach *= 2
        if rank[rows[-1]] == len(rows) - 1:
            break

    before = symbols[rows - 1]
    extended = np.argsort(before, kind="stable")
    leads = symbols[rows]
    edge = np.concatenate([[True], leads[1:] != leads[:-1]])
    whole = np.flatnonzero(~edge)
    for _ in range(length - 1):
        interval = np.cumsum(edge, dtype=np.int32)
        split = interval[extended[whole]] != interval[extended[whole - 1]]
        if not split.any():
            break
        edge[whole[split]] = True
        whole = whole[~split]
    shared = ~edge | np.append(~edge[1:], False)
    place = rows[shared]
    part = np.searchsorted(ends, place)
    return part, place - (ends - sizes)[part], np.cumsum(edge)[shared]


def _repeats_in_batch(batch: pa.Table) -> pa.Table:
    """Spans of a batch's stretches that an earlier place in it also has."""
    ids, starts = batch["id"].to_numpy(), batch["start"].to_numpy().astype(np.int64)
    part, offset, kind = common_windows(batch["bytes"].to_pylist())
    start = starts[part] + offset
    order = np.lexsort((start, ids[part], kind))
    part, offset, kind, start = part[order], offset[order], kind[order], start[order]
    head = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1]])[: len(kind)])
    first = np.repeat(head, np.diff(np.append(head, len(kind))))
    later = (ids[part] > ids[part[first]]) | (start > start[first])
    part, start = part[later], start[later]
    order = np.lexsort((start, part))
    part, start = part[order], start[order]
    fresh = np.concatenate([[True], (part[1:] != part[:-1]) | (start[1:] != start[:-1] + 1)])[: len(part)]
    head = np.flatnonzero(fresh)
    last = np.append(head[1:], len(part))[: len(head)] - 1
    return pa.table(
        {
            "id": pa.array(ids[part[head]], pa.int64()),
            "copy": batch["copy"].take(pa.array(part[head])),
            "start": pa.array(start[head], pa.int32()),
            "end": pa.array(start[last] + LENGTH, pa.int32()),
        }
    )


def _cut(width: int) -> Column:
    """Parts of a stretch whose windows lie in the same ``width`` places before the anchor.

    Their key is a hash of the bytes that all windows in such places cover.
    """
    kinds = pa.struct([("key", pa.int64()), ("start", pa.int32()), ("at", pa.int32()), ("bytes", pa.binary())])

    def cut(starts: pa.Array, ats: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for start, at, text in zip(starts.to_pylist(), ats.to_pylist(), texts.to_pylist()):
            block = TextBlock(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
            place = at - start
            cells = np.arange(max(place - len(text) + LENGTH, 0) // width, place // width + 1)
            core = np.maximum(place - cells * width, 0)
            core_end = np.minimum(place - cells * width - width + 1 + LENGTH, len(text))
            keys = mix(block.hashes(core, core_end) + cells.astype(np.uint64)).view(np.int64)
            low = np.maximum(place - cells * width - width + 1, 0)
            high = np.minimum(place - cells * width, len(text) - LENGTH) + LENGTH
            out.append([
                {"key": int(k), "start": start + int(a), "at": at, "bytes": text[a:b]}
                for k, a, b in zip(keys, low, high)
            ])
        return pa.array(out, pa.list_(kinds))

    cut.__annotations__ = {"starts": pa.Array, "ats": pa.Array, "texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, "array<struct<key:bigint,start:int,at:int,bytes:binary>>")("start", "at", "bytes")


def _shared_by_unequal(found: DataFrame) -> DataFrame:
    """Repeated spans among stretches with a common key: id, copy, start, end.

    ``found`` has key, id, copy, start, at and bytes.
    """
    spans = []
    for width in (*CUTS, None):
        found = stored(found, "stretches")
        sizes = found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        sized = found.join(sizes, "key")
        small = sized.where(F.col("n") <= GROUP_MOST)
        n = small.count()
        if n:
            batch = F.pmod(F.xxhash64("key"), F.lit(math.ceil(n / BATCH_STRETCHES)))
            spans.append(
                small.select(batch.alias("batch"), "id", "copy", "start", "bytes")
                .groupBy("batch")
                .applyInArrow(_repeats_in_batch, "id bigint, copy bigint, start int, end int")
            )
        large = sized.where(F.col("n") > GROUP_MOST).drop("n")
        if large.isEmpty():
            break
        if width is None:
            first = large.groupBy("key").agg(F.min(F.struct("id", "start")).alias("first"))
            later = large.join(first, "key").where(F.struct("id", "start") > F.col("first"))
            spans.append(later.select("id", "copy", "start", (F.col("start") + LENGTH).alias("end")))
            break
        found = large.select("id", "copy", F.inline(_cut(width)))
    if not spans:
        return found.select("id", "copy", "start", F.col("at").alias("end")).limit(0)
    out = spans[0]
    for more in spans[1:]:
        out = out.unionByName(more)
    return out


def _slices(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, wanted in zip(texts.cast(pa.binary()), spans.to_pylist()):
        data = text.as_buffer()
        out.append([data[s["start"] : s["end"]].to_pybytes() for s in wanted])
    return pa.array(out, pa.list_(pa.binary()))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The remaining bytes of each text and the longest runs removed from it."""
    kept, removed, at = [], [], 0
    for block in blocks(texts):
        text, columns, again = stretches(block)
        edges = np.zeros(len(block.data) + 1, np.int32)
        origin = block.starts[text[again]]
        np.add.at(edges, origin + columns["start"][again], 1)
        np.add.at(edges, origin + columns["end"][again], -1)
        own = spans.slice(at, block.n)
        lengths = np.diff(own.offsets.to_numpy()) if not own.null_count else [len(x or ()) for x in own.to_pylist()]
        flat = own.flatten()
        origin = np.repeat(block.starts[:-1], lengths)
        np.add.at(edges, origin + flat.field("start").to_numpy(), 1)
        np.add.at(edges, origin + flat.field("end").to_numpy(), -1)
        gone = np.cumsum(edges[:-1]) > 0
        start, end = block.runs(gone)
        owner = block.text_of(start)
        rows = pa.StructArray.from_arrays(
            [pa.array(x - block.starts[owner], pa.int32()) for x in (start, end)], fields=list(SPAN)
        )
        removed.append(lists(rows, np.bincount(owner, minlength=block.n)))
        ends = np.concatenate([[0], np.cumsum(~gone)])[block.starts]
        kept.append(
            pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), block.n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(block.data[~gone])]
            ).cast(pa.binary())
        )
        at += block.n
    fields = [pa.field("kept", pa.binary()), pa.field("removed", pa.list_(SPAN))]
    if not kept:
        return pa.array([], pa.struct(fields))
    return pa.StructArray.from_arrays([pa.concat_arrays(kept), pa.concat_arrays(removed)], fields=fields)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, the bytes ``kept`` and the spans ``removed`` (start, end) of each row.

    A byte goes if a 100-byte string over it also starts earlier: in a smaller
    doc_id, or at a smaller place under the same id.  Strings are judged on the
    input.  A null text counts as empty and a null id as the largest.  Of rows that
    share an id, the one with the string at the smaller place keeps it, and at the
    same place all do.  What is left may end inside a character.
    """
    for f in (_slices, _without):
        f.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    rows = with_copy(docs.select("doc_id", "text")).select(
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"),
        "copy",
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    split = F.arrow_udf(
        struct_udf(_new_stretches, pa.struct([("stretches", pa.list_(STRETCH))])),
        "stretches array<struct<anchor:bigint,stretch:bigint,start:int,end:int,at:int>>",
    ).asNondeterministic()
    every = rows.select("id", "copy", split("text").alias("s")).select("id", "copy", F.inline("s.stretches"))
    # Rows that share an id have no equal stretches this way, so their places are compared in groups.
    every = every.withColumn("stretch", F.col("stretch").bitwiseXOR(F.col("copy")))
    anchors = every.groupBy("anchor").agg(
        F.min("id").alias("first"), (F.min("stretch") == F.max("stretch")).alias("equal"), F.count("*").alias("n")
    )
    shared = stored(every.join(anchors.where("n > 1").drop("n"), "anchor"), "anchors")

    unequal = shared.where("NOT equal").drop("first")
    owners = unequal.groupBy("stretch").agg(F.min("id").alias("first"))
    unequal = unequal.join(owners, "stretch")
    whole = shared.where("equal AND id > first").unionByName(unequal.where("id > first"))

    wanted = unequal.where("id = first").groupBy("id", "copy").agg(F.collect_set(F.struct("anchor", "start", "end", "at")).alias("s"))
    cut = F.arrow_udf(_slices, "array<binary>").asNondeterministic()
    found = (
        wanted.join(rows, ["id", "copy"])
        .select("id", "copy", "s", cut("text", "s").alias("bytes"))
        .select("id", "copy", F.inline(F.arrays_zip("s", "bytes")))
        .select(F.col("s.anchor").alias("key"), "id", "copy", "s.start", "s.at", "bytes")
    )
    spans = (
        whole.select("id", "copy", "start", "end")
        .unionByName(_shared_by_unequal(found))
        .groupBy("id", "copy")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    without = F.arrow_udf(_without, "kept binary, removed array<struct<start:int,end:int>>").asNondeterministic()
    return (
        rows.join(spans, ["id", "copy"], "left")
        .select("doc_id", "text", without("text", F.coalesce("spans", none)).alias("r"))
        .select("doc_id", "text", "r.*")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    spans = F.col("removed")
    return drop_repeated_passages(read(spark, folder, "documents")).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size(spans).cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
