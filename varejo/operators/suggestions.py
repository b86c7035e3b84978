"""Suggest known product descriptions for those the brand map lacks.

Texts are compared as sets of words.  Two sets that share at least half of their
words in all also share one among the rarest words of each, so only texts with a
rare word in common are compared, and no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varejo.functions.text import norm
from varejo.operators.joins import lookup_join

LEAST_SIMILARITY = 0.5
SPACE = "[ \\t\\n\\r\u00a0]+"


def distinct_words(text: str) -> Column:
    """The distinct words of a text, parted by spaces, tabs, line ends and no-break spaces."""
    return F.array_distinct(F.filter(F.split(text, SPACE), lambda w: w != ""))


def by_rare_word(texts: DataFrame, text: str, frequency: DataFrame) -> DataFrame:
    """text, its words, and one row for each of its rarest words that a similar text must share one of."""
    words = texts.select(text, distinct_words(text).alias("words")).withColumn("word", F.explode("words"))
    known = lookup_join(words, frequency, [("word", "known_word")])
    ranked = F.sort_array(F.collect_list(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "word")))
    rarest = known.groupBy(text).agg(F.first("words").alias("words"), ranked.alias("ranked"))
    needed = F.size("ranked") - F.ceil(F.size("ranked") * LEAST_SIMILARITY).cast("int") + 1
    return rarest.select(text, "words", F.explode(F.slice("ranked", F.lit(1), needed)).alias("r")).select(text, "words", "r.word")


def suggest_brand_matches(raw: DataFrame, brand_map: DataFrame) -> DataFrame:
    """produto, suggestion, similarity and rows of each unknown description with a known one like it.

    Similarity is the share of words in both among words in either; ties take the
    smallest suggestion.
    """
    known = brand_map.select(norm("description").alias("suggestion")).dropna().distinct()
    counts = raw.groupBy(norm("produto").alias("produto")).agg(F.count(F.lit(1)).alias("rows"))
    unknown = lookup_join(counts.dropna(), known, [("produto", "suggestion")], how="left_anti")
    frequency = known.select(F.explode(distinct_words("suggestion")).alias("known_word")).groupBy("known_word").agg(F.count(F.lit(1)).alias("texts"))
    left = by_rare_word(unknown, "produto", frequency)
    right = by_rare_word(known, "suggestion", frequency).withColumnRenamed("words", "known_words")
    shared = F.size(F.array_intersect("words", "known_words"))
    similarity = shared / (F.size("words") + F.size("known_words") - shared)
    pairs = left.join(right, "word").select("produto", "suggestion", similarity.alias("similarity")).where(F.col("similarity") >= LEAST_SIMILARITY)
    best = pairs.groupBy("produto").agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "suggestion")).alias("best"))
    return best.join(unknown, "produto").select("produto", "best.suggestion", (-F.col("best.distance")).alias("similarity"), "rows")
