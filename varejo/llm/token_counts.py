"""Token counts of whole texts, kept in a cache by digests of text and tokenizer.

The cache is a Parquet folder of (tokenizer, content, n_tokens). A text is encoded only if
no row has its digest, and once however many documents hold it. A new tokenizer file or
library version has another digest, so that old counts never pass for new ones.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from importlib.metadata import version

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.skew import with_values
from varejo.llm.storage import new_folder, stored
from varejo.llm.workers import GAP, kept

CACHE = "tokenizer string, content binary, n_tokens long"
TOKEN_LIMIT = 512
KNOWN_WORDS = 1_000_000
#: Texts in one call of a library, which holds all their tokens at once.
CALL_TEXTS = 64


class TokenCounter:
    """Counts tokens as tokenizers (.json) or sentencepiece (.model) give them, without added special tokens."""

    def __init__(self, path: str):
        self.known: dict[str, int] = {}
        self.apart = False
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            self.lengths = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.lengths = lambda texts: [len(e) for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            self.apart = parts_at_spaces(json.loads(model.to_str()))

    def count(self, text: str) -> int:
        if not self.apart:
            return self.lengths([text])[0]
        first, *words = GAP.split(text)
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > KNOWN_WORDS:  # bounds memory and changes no result
            self.known.clear()
            new = list(set(words))
        for at in range(0, len(new), CALL_TEXTS):
            own = new[at : at + CALL_TEXTS]
            self.known.update(zip(own, self.lengths([" " + w for w in own])))
        return self.lengths([first])[0] + sum(map(self.known.__getitem__, words))


def parts_at_spaces(settings: dict) -> bool:
    """Whether a tokenizer's tokens never reach across a single space into the next word."""
    split = settings["pre_tokenizer"] or {}
    added = settings["added_tokens"]
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added)
    return settings["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and plain


def tokenizer_digest(path: str) -> str:
    """SHA-256 of the tokenizer's file and its library's name and version."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as f:
        return hashlib.sha256(f"{library} {version(library)} ".encode() + f.read()).hexdigest()


def cached_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """content and n_tokens of the tokenizer's rows in the cache, repeats included; none if there is no cache yet."""
    try:
        rows = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE)
    return rows.filter(F.col("tokenizer") == tokenizer).select("content", "n_tokens")


def token_counts(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of docs.

    Null texts count as empty, which has no tokens. Repeated rows, null and repeated
    doc_ids each keep their row; other columns are ignored. Texts the cache lacks are
    encoded and appended to it; a run that stops halfway leaves right rows there.
    """
    spark, digest = docs.sparkSession, tokenizer_digest(tokenizer)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("content"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    rows = stored(keyed.drop("text"), "text-digests")
    distinct = stored(rows.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("times")), "distinct-texts")
    misses = distinct.join(cached_counts(spark, cache, digest), "content", "left_anti").select("content", F.col("doc_id").alias("of_doc"))
    texts = keyed.join(misses.withColumnRenamed("content", "missing"), (F.col("content") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("of_doc")), "left_semi")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = kept(("token counter", tokenizer, digest), lambda: TokenCounter(tokenizer))
        for batch in batches:
            yield pd.DataFrame({"tokenizer": digest, "content": batch.content, "n_tokens": [counter.count(t) for t in batch.text]})

    texts.select("content", "text").mapInPandas(count, CACHE).write.mode("append").parquet(cache)
    counts = cached_counts(spark, cache, digest).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return with_values(rows, stored(distinct.drop("doc_id").join(counts, "content"), "text-counts"), "content", "times").drop("content")


def count_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, and which ones pass TOKEN_LIMIT, from a cache that starts empty."""
    counts = token_counts(spark.read.parquet(f"{tables}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", new_folder(spark, "token-counts"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
