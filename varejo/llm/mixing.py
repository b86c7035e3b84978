"""Mix sources to target weights by a low-discrepancy schedule of equal blocks of words.

Rows without an id are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varejo.llm.storage import running_total, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 128
WORD = r"[^\x20\x09-\x0D]+"
#: The golden ratio's fraction of 2^31; odd, so 2^31 slots meet each point once.
PERIOD, GOLDEN = 1 << 31, 1327217885
CELLS = 4096


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its number from 0, source_size, target, base (words of sources before it).

    Weights repeat over the sources by code point, null last. Targets are the common
    level times the weight, but at most MOST_REPEATS times the source's size.
    """
    # Windows without a key pass one row per source.
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(ordered).cast("long") - 1)
    rows = rows.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") % len(WEIGHTS) + 1).cast("int")))
    rows = rows.withColumns({
        "base": F.sum("source_size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("source_size"),
        "most": F.col("source_size") * MOST_REPEATS,
        "words": SHARE * F.sum("source_size").over(Window.partitionBy()),
    })
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("words") - (F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))) / F.sum("weight").over(after)
    # Each full source raises the level of the rest until the next has room: the highest level stands.
    rows = rows.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return rows.withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("most"))).drop("level", "most", "words", "weight")


def schedule(targets: DataFrame) -> DataFrame:
    """slot, source_no, rank: which source fills each slot, and its how-manieth slot it is.

    Slot i stands at the fraction of i golden ratios; sources own intervals as long as
    their targets. So every stretch of the schedule has nearly the target weights.
    """
    spark = targets.sparkSession
    ordered = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    spans = targets.withColumn("end", F.sum("target").over(ordered)).withColumn("total", F.sum("target").over(Window.partitionBy()))
    spans = spans.filter("target > 0").select("source_no", ((F.col("end") - F.col("target")) / F.col("total")).alias("low"), F.when(F.col("end") >= F.col("total"), 1.0).otherwise(F.col("end") / F.col("total")).alias("high"))
    spans = spans.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    words = targets.agg(F.sum("target")).first()[0] or 0
    slots = spark.range(round(words / BLOCK_WORDS)).withColumnRenamed("id", "slot")
    slots = slots.withColumn("at", F.col("slot") % PERIOD * GOLDEN % PERIOD / PERIOD).withColumn("cell", F.floor(F.col("at") * CELLS))
    placed = slots.join(spans, "cell").filter("at >= low and at < high").select("slot", "source_no", F.lit(1).cast("long").alias("one"))
    placed = running_total(placed, "one", ["source_no", "slot"], "before")
    firsts = placed.groupBy("source_no").agg(F.min("before").alias("first"))
    return placed.join(F.broadcast(firsts) if firsts.count() <= 100_000 else firsts, "source_no").select("slot", "source_no", (F.col("before") - F.col("first")).alias("rank"))


def settled(planned: DataFrame, sources: DataFrame) -> DataFrame:
    """slot, source_no, block, most: the schedule with as many slots as each source's target needs.

    Slots too many are left out, missing ones follow the schedule, and most is where in
    the source the target is reached, so that every source gets its target to the word.
    """
    blocks, whole = F.ceil(F.col("source_size") / BLOCK_WORDS), F.ceil("target")
    rounds = F.floor(whole / F.col("source_size"))
    needs = sources.filter("target > 0").select("source_no", "source_size", blocks.alias("blocks"), whole.alias("whole"), (rounds * blocks + F.ceil((whole - rounds * F.col("source_size")) / BLOCK_WORDS)).alias("need"))
    planned = stored(planned, "schedule")
    have = F.coalesce("have", F.lit(0).cast("long"))
    late = needs.join(planned.groupBy("source_no").agg(F.count("*").alias("have")), "source_no", "left").filter(have < F.col("need"))
    late = late.select("source_no", F.explode(F.sequence(have, F.col("need") - 1)).alias("rank"), F.lit(1).cast("long").alias("one"))
    after = (planned.agg(F.max("slot")).first()[0] or 0) + 1
    late = running_total(late, "one", ["rank", "source_no"], "before").select((F.col("before") + after).alias("slot"), "source_no", "rank")
    slots = planned.unionByName(late).join(needs, "source_no").filter("rank < need")
    return slots.select("slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"), (F.col("whole") - F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size")).alias("most"))


def mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, segments) of the mix of doc_id, text and source.

    documents: doc_id, start, source_no, size, source_size, target. segments: slot, doc_id,
    start, first_word, words: which words of which document fill each slot. A source's
    documents are shuffled by hash and laid end to end in blocks; its slots take the
    blocks in turn, at most MOST_REPEATS times. Empty and null texts have size 0 and
    fill nothing; an empty table gives empty results.
    """
    sizes = stored(docs.filter("doc_id is not null").select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes), "targets")
    sources = F.broadcast(targets) if targets.count() <= 100_000 else targets
    known = sizes.join(sources, sizes.source.eqNullSafe(targets.source)).select("doc_id", "source_no", "size", "source_size", "target", "base")
    placed = stored(running_total(known.withColumn("mixed", F.xxhash64("doc_id")), "size", ["source_no", "mixed", "doc_id"], "start"), "placed")
    begin = F.col("start") - F.col("base")
    parts = placed.filter("size > 0").select("doc_id", "source_no", "size", "start", begin.alias("begin"), F.explode(F.sequence(F.floor(begin / BLOCK_WORDS), F.floor((begin + F.col("size") - 1) / BLOCK_WORDS))).alias("block"))
    slots = settled(schedule(targets), sources)
    low = F.greatest(F.col("block") * BLOCK_WORDS, F.col("begin"))
    high = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("begin") + F.col("size"), F.col("most"))
    segments = parts.join(slots, ["source_no", "block"]).filter(high > low).select("slot", "doc_id", "start", (low - F.col("begin")).alias("first_word"), (high - low).alias("words"))
    return placed.select("doc_id", "start", "source_no", "size", "source_size", "target"), segments


def taken_words(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes."""
    documents, segments = mix(docs)
    taken = segments.groupBy("doc_id", "start").agg(F.sum("words").alias("taken"))
    return documents.join(taken, ["doc_id", "start"], "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, to the nearest whole document."""
    copies = taken_words(docs).filter("size > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    copies = copies.groupBy("doc_id").agg(F.max("_copies").alias("_copies")).filter("_copies > 0")
    return docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def mix_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """How the whole documents table is mixed."""
    return taken_words(spark.read.parquet(f"{tables}/documents.parquet"))
