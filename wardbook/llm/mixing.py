"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots.  Slot i stands at the fractional part of i times the
golden ratio, and the source whose share of the weights covers that point fills
it, so every stretch of the mix is close to the weights.  A source's documents,
in shuffled order, form a stream that starts over when it runs out and is cut into
blocks of equally many words; its slots take these blocks in turn.  The last block
ends at the source's target, so a source smaller than a block gets its share too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.tables import read, stored

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
#: The schedule's length.  It fixes the block size, not how much is mixed.
SLOTS = 1 << 17
CELLS = 1024
SLICE_BITS = 10
GOLDEN = 0.6180339887498949


def targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """One row per source: its number, size, and target words.

    ``sizes`` has ``source`` and ``size``.  A target stops at ``repeats`` times the
    source's size; what is over goes to the other sources by weight.  That fixed
    point is found in one pass over the sources, by the ratio of limit to weight.
    """
    everywhere = Window.partitionBy()
    upto = Window.orderBy("ratio")
    numbered = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(repeats))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everywhere) * share)
    )
    full = F.sum("most").over(upto) + F.col("ratio") * (F.sum("weight").over(everywhere) - F.sum("weight").over(upto))
    known = numbered.withColumn("full", full <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everywhere)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everywhere)
    return known.select(
        "number",
        "source",
        "source_size",
        F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * left / F.nullif(open_weight, F.lit(0))).alias("target"),
    )


def schedule(spark: SparkSession, sources: DataFrame, slots: int) -> DataFrame:
    """The mix as slots in order: slot, the source's number and which of its blocks fills the slot.

    ``sources`` has ``number``, ``target``, ``wanted`` and ``block_words``.  Blocks that a
    source still lacks at the end of the schedule follow there.
    """
    upto = F.sum("target").over(Window.orderBy("number"))
    total = F.sum("target").over(Window.partitionBy())
    shares = sources.where("target > 0").select(
        "number",
        (total / F.col("block_words")).alias("needed"),
        ((upto - F.col("target")) / total).alias("low"),
        (upto / total).alias("high"),
    )
    # Points and shares meet in cells of equal width, so the join has a key.
    last = F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))
    by_cell = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), last)))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.pmod(F.col("id") * GOLDEN, F.lit(1.0)).alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(by_cell, "cell")
        .where("point >= low AND point < high AND slot < needed")
        .select("slot", "number", (F.row_number().over(Window.partitionBy("number").orderBy("slot")) - 1).cast("bigint").alias("block"))
    )
    final = F.floor((F.col("wanted") - 1) / F.col("block_words"))
    blocks = sources.where("wanted > 0").select("number", F.explode(F.sequence(F.lit(0).cast("bigint"), final)).alias("block"))
    return blocks.join(drawn, ["number", "block"], "left").select(
        F.coalesce("slot", F.col("block") + slots).alias("slot"), "number", "block"
    )


def streams(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document with the place of its words, ``start`` to ``end``, in its source's shuffled stream."""
    order = F.xxhash64("doc_id")
    placed = sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = placed.withColumn("slice", F.shiftrightunsigned(order, 64 - SLICE_BITS))
    before = Window.partitionBy("number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("number", "slice")
        .agg(F.sum("size").alias("n"))
        .select("number", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("number", "slice").orderBy(order, "doc_id", "size")
    end = F.col("offset") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    return placed.join(offsets, ["number", "slice"]).withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = TOTAL_SHARE,
    slots: int = SLOTS,
) -> DataFrame:
    """Each document's part in the mix: doc_id, source, size, source_size, target, taken words and slots.

    ``slots`` are the places in the mix that the document's words fill, in order;
    whoever reads the mix slot by slot gets sources near their weights at any point.

    Sources are weighted in the order of their names, a null source last.  A null
    text has no words.  A block may end inside a document, so ``taken`` can be any
    number from 0 to twice the size.  Repeated rows are documents of their own.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = stored(docs.select("doc_id", "source", words.alias("size")), "sizes")
    block_words = F.greatest(F.lit(1), F.ceil(F.sum("target").over(Window.partitionBy()) / slots))
    wanted = F.round("target").cast("bigint")
    sources = stored(
        targets(sized, weights, share, MOST_REPEATS).withColumn("block_words", block_words).withColumn("wanted", wanted), "sources"
    )

    placed = streams(sized, sources)
    columns = ["doc_id", "source", "size", "source_size", "target"]
    width, block = F.col("block_words"), F.col("block")
    start = F.col("start") + F.col("turn") * F.col("source_size")
    parts = (
        placed.where("size > 0")
        .withColumn("turn", F.explode(F.array(*map(F.lit, range(MOST_REPEATS)))))
        .withColumn("from", start)
        .withColumn("to", F.least(F.col("from") + F.col("size"), "wanted"))
        .withColumn("reached", F.sequence(F.floor(F.col("from") / width), F.floor((F.greatest("to", F.col("from") + 1) - 1) / width)))
        .withColumn("block", F.explode("reached"))
        .withColumn("words", F.greatest(F.lit(0), F.least("to", (block + 1) * width) - F.greatest("from", block * width)))
    )
    taken = (
        parts.join(schedule(docs.sparkSession, sources, slots), ["number", "block"], "left")
        .groupBy(*columns, "number", "start")
        .agg(
            F.sum(F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0)).cast("bigint").alias("taken"),
            F.sort_array(F.collect_list(F.when(F.col("words") > 0, F.col("slot")))).alias("slots"),
        )
    )
    empty = placed.where("size = 0").select(*columns, F.lit(0).cast("bigint").alias("taken"), F.array().cast("array<bigint>").alias("slots"))
    return taken.select(*columns, "taken", "slots").unionByName(empty)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of half again the corpus takes, and where in the mix they stand."""
    return mix(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "slots")
