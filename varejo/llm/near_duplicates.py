"""Near-duplicate documents by MinHash with tensored banding and full verification.

Two small collections of bands are computed for each document. Table keys combine a
band of one with a band of the other, so BANDS^2 tables cost 2 * BANDS bands of
hashing. Documents that share a key fall into one family; all pairs of a family are
compared on whole shingle sets, in blocks of bounded size.

Rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.components import components
from varejo.llm.storage import stored
from varejo.llm.words import FOLDED, Words, chunks, mixed, windows

SHINGLE_WORDS, PERCENT = 5, 80
BANDS, ROWS = 10, 3
TILE = 256
COLUMNS = 4096


def shingles(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a shorter text's words form one shingle."""
    words = Words(texts, FOLDED)
    hashes = words.hashes()
    found, places = windows(hashes, words.counts, width)
    ends = np.searchsorted(places, words.firsts)
    for t, n in enumerate(words.counts):
        if n >= width:
            yield np.unique(found[ends[t] : ends[t + 1]])
        else:
            own = hashes[words.firsts[t] : words.firsts[t + 1]]
            yield windows(own, np.array([n]), int(n))[0] if n else own


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, two checksums of the shingle set, and its 2 * BANDS bands."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, (2 * BANDS, ROWS), dtype=np.uint64) | np.uint64(1)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for part in chunks(batch.text):
                sets = list(shingles(part, width))
                ids = batch.doc_id.to_numpy()[at : at + len(part)]
                at += len(part)
                full = [k for k, s in enumerate(sets) if len(s)]
                bands, sums = np.zeros((len(sets), 2 * BANDS), np.uint64), np.zeros((len(sets), 2), np.uint64)
                if full:
                    every = np.concatenate([sets[k] for k in full])
                    starts = np.append(0, np.cumsum([len(sets[k]) for k in full]))[:-1]
                    for b, band in enumerate(factors):
                        for factor in band:
                            bands[full, b] = mixed(bands[full, b] + np.minimum.reduceat(every * factor, starts))
                    sums[full] = np.stack([np.add.reduceat(mixed(every + np.uint64(k)), starts) for k in (1, 2)], 1)
                yield pd.DataFrame({"doc_id": ids, "n_shingles": [len(s) for s in sets], "sum1": sums[:, 0].astype(np.int64), "sum2": sums[:, 1].astype(np.int64), "bands": list(bands.astype(np.int64))})

    return docs.select("doc_id", "text").filter("doc_id is not null").mapInPandas(rows, "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>")


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first one it reaches by links of PERCENT similarity within the list."""
    sizes = np.array([len(s) for s in sets])
    columns = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, columns[-1] + 1, COLUMNS):
        a, b = np.searchsorted(columns, (low, low + COLUMNS))
        marks = np.zeros((len(sets), COLUMNS), np.float32)
        marks[owner[a:b], columns[a:b] - low] = 1
        common += marks @ marks.T
    links = 100 * common >= PERCENT * (sizes[:, None] + sizes - common)
    first = np.arange(len(sets))
    while True:
        now = np.where(links, first, len(sets)).min(1)
        if (now == first).all():
            return first
        first = now


def verify(docs: DataFrame, families: DataFrame, width: int) -> DataFrame:
    """Links (a, b) that join the same documents as all true links within each family.

    families: doc_id, family, members. Families are cut into tiles of about TILE
    documents and each pair of tiles is one unit of work; small families share units.
    """
    tiles = F.ceil(F.col("members") / TILE)
    tile = F.pmod(F.xxhash64("doc_id"), tiles)
    dealt = families.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
    units = max(1, families.count() // TILE)
    unit = F.when(tiles == 1, F.pmod(F.xxhash64("family"), F.lit(units))).otherwise(F.xxhash64("family", F.least("tile", "other"), F.greatest("tile", "other")))
    dealt = dealt.select("doc_id", "family", unit.alias("unit"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s.tobytes() for part in chunks(batch.text) for s in shingles(part, width)]
            yield pd.DataFrame({"doc_id": batch.doc_id, "shingles": found})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in rows.groupby("family"):
            ids = own.doc_id.to_numpy()
            out.append(pd.DataFrame({"a": ids, "b": ids[linked([np.frombuffer(s, np.uint64) for s in own.shingles])]}))
        found = pd.concat(out)
        return found[found.a != found.b]

    texts = docs.select("doc_id", "text").join(families.select("doc_id"), "doc_id")
    known = texts.mapInPandas(sets, "doc_id long, shingles binary")
    return known.join(dealt, "doc_id").groupBy("unit").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest linked doc_id) and kept for each document.

    Documents with equal shingle sets are first collapsed to one. Null and empty texts
    have no shingles and link with nothing. A link at exactly PERCENT similarity is
    found with probability 0.998, and closer ones more surely.
    """
    found = stored(sketch(docs, width), "sketches")
    full = found.filter("n_shingles > 0")
    firsts = stored(full.groupBy("n_shingles", "sum1", "sum2").agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("x")).select("n_shingles", "sum1", "sum2", "x.*"), "distinct")
    keys = [F.xxhash64(F.lit(i * BANDS + j), F.col("bands")[i], F.col("bands")[BANDS + j]) for i in range(BANDS) for j in range(BANDS)]
    keyed = firsts.select("doc_id", F.explode(F.array(*keys)).alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).filter("b < last").select("key", "b")
    families = components(keyed.join(leaders, "key").select(F.col("doc_id").alias("a"), "b"))
    sizes = families.groupBy("component").agg(F.count("*").alias("members"))
    families = stored(families.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "members"), "families")
    joined = components(verify(docs, families, width))
    whole = firsts.select("n_shingles", "sum1", "sum2", F.col("doc_id").alias("first")).join(joined, F.col("first") == F.col("node"), "left")
    whole = whole.select("n_shingles", "sum1", "sum2", F.coalesce("component", "first").alias("component_id"))
    out = found.drop("bands").join(whole, ["n_shingles", "sum1", "sum2"], "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def unique_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, all columns kept."""
    return docs.join(near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def near_duplicates_of_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates on four-word shingles over the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), width=4)
