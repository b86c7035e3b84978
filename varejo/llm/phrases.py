"""Phrases whose words stand together more often than apart, mined in two passes.

First the hashes of all phrases are counted over the whole corpus. Those found SUPPORT
times fill a bitmap of fixed size. Then all phrases that the bitmap lets through are
counted exactly, by their text. Phrases that share a hash, or a full bitmap, let more
phrases through, but never hold one back.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varejo.llm.storage import stored
from varejo.llm.words import BASE, FOLDED, Words, chunks, mixed

LONGEST = 4
SUPPORT = 30
TOP = 2000
#: Bits of the bitmap's addresses, and bytes of text for each part of the hashes that one task mines.
BITMAP_BITS = 27
PART_BYTES = 1 << 23
#: Ranges of a part's hashes that are sorted one after another.
RANGES = 16
#: Hashes, and phrases, that a task gathers before it passes their counts on; and phrases passed on at once.
HELD_HASHES = 1 << 22
HELD_PHRASES = 600_000
CALL_PHRASES = 50_000

ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BETWEEN_WORDS = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
FOLD = np.where(BETWEEN_WORDS, 0, np.where(FOLDED == 0, np.arange(256), FOLDED)).astype(np.uint8)
#: For bytes.translate: A-Z as a-z, and spaces between words.
SPACED = bytes(32 if gap else b + 32 * (65 <= b <= 90) for b, gap in enumerate(BETWEEN_WORDS.tolist()))


def phrase_hashes(texts: list[bytes], langs: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray, Words]]:
    """For each length: it, the hashes of all phrases within pieces, their first words, and the words."""
    words = Words(texts, FOLD)
    piece = np.cumsum(ENDS_PIECE[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)])[words.starts]
    seeds = mixed(np.array([zlib.crc32(x.encode()) for x in langs], np.uint64) + np.uint64(1))
    own, found = words.hashes(), seeds[words.text]
    for length in range(1, LONGEST + 1):
        n = max(0, len(own) - length + 1)
        found = mixed(found[:n] * np.uint64(BASE) + own[length - 1 :])
        whole = np.flatnonzero(piece[:n] == piece[length - 1 :])
        yield length, found[whole], whole, words


def portions(batch: pd.DataFrame) -> Iterator[tuple[list[bytes], list[str]]]:
    """Texts and their languages in portions of bounded size, or of one long text."""
    at, langs = 0, batch.lang.tolist()
    for texts in chunks(batch.text):
        yield texts, langs[at : at + len(texts)]
        at += len(texts)


def frequent_bitmap(docs: DataFrame, support: int) -> np.ndarray:
    """A bitmap over phrase hashes that holds every phrase found at least support times.

    Parts of the hashes are counted apart, in more parts the more text there is; each
    gives its own piece of the bitmap, so that the driver gets the same few megabytes
    from any corpus.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(BITMAP_BITS - 3, (size // PART_BYTES).bit_length())
    # Counts of one task stop at the support, so they take few bytes.
    counts = np.min_scalar_type(support)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted(held: list[np.ndarray]) -> pd.DataFrame:
            hashes, times = np.unique(np.concatenate(held), return_counts=True)
            part = (hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
            keys, times = (hashes >> np.uint64(32 - bits)).astype(np.uint32), np.minimum(times, support).astype(counts)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            cuts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(part)])]
            return pd.DataFrame({"part": part[starts], "keys": [keys[c].tobytes() for c in cuts], "times": [times[c].tobytes() for c in cuts]})

        held, n = [], 0
        for batch in batches:
            for texts, langs in portions(batch):
                for _, hashes, _, _ in phrase_hashes(texts, langs):
                    held.append(hashes)
                    n += len(hashes)
                if n >= HELD_HASHES:
                    yield counted(held)
                    held, n = [], 0
        if n:
            yield counted(held)

    def mine(rows: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(1 << (BITMAP_BITS - bits), np.uint8)
        found = [(np.frombuffer(k, np.uint32), np.frombuffer(t, counts)) for k, t in zip(rows["keys"], rows.times)]
        # Each row's keys are in order, so a range of them is a slice.
        cuts = [np.append(np.searchsorted(k, np.arange(RANGES, dtype=np.uint32) * np.uint32((1 << 32) // RANGES)), len(k)) for k, _ in found]
        for r in range(RANGES):
            keys, times = (np.concatenate([x[k][c[r] : c[r + 1]] for x, c in zip(found, cuts)]) for k in (0, 1))
            order = np.argsort(keys)
            keys, times = keys[order], times[order]
            starts = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
            if len(starts):
                frequent = keys[starts][np.add.reduceat(times.astype(np.int64), starts) >= support]
                marks[frequent >> np.uint32(32 - BITMAP_BITS + bits)] = 1
        return pd.DataFrame({"part": [rows.part.iloc[0]], "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    pieces = docs.mapInPandas(count, "part long, keys binary, times binary").groupBy("part").applyInPandas(mine, "part long, marks binary")
    for r in pieces.collect():
        bitmap[r.part * len(r.marks) : (r.part + 1) * len(r.marks)] = np.frombuffer(r.marks, np.uint8)
    return bitmap


def phrase_counts(docs: DataFrame, support: int) -> DataFrame:
    """lang, n_words, phrase and n for all phrases of 1 to LONGEST words found at least support times.

    A row of 0 words holds the number of all words of each language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_bitmap(docs, support))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A phrase's key begins with its language's number in four bytes, which takes less memory than a tuple.
        bitmap, found, numbers = shared.value, Counter(), {}

        def rows(keys: list[bytes]) -> Iterator[pd.DataFrame]:
            names = list(numbers)
            for at in range(0, len(keys), CALL_PHRASES):
                own = keys[at : at + CALL_PHRASES]
                spoken = [k[4:] for k in own]
                yield pd.DataFrame({
                    "lang": [names[int.from_bytes(k[:4])] for k in own], "n_words": [p.count(b" ") + 1 if p else 0 for p in spoken],
                    "phrase": spoken, "n": [found.pop(k) for k in own],
                })

        for batch in batches:
            for texts, langs in portions(batch):
                split = b" ".join(texts).translate(SPACED).split(b" ")
                split = [w for w in split if w]
                marks = [numbers.setdefault(x, len(numbers)).to_bytes(4) for x in langs]
                for length, hashes, firsts, words in phrase_hashes(texts, langs):
                    if length == 1:
                        for mark, n in zip(marks, words.counts.tolist()):
                            found[mark] += n
                    at = hashes >> np.uint64(64 - BITMAP_BITS)
                    firsts = firsts[(bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                    found.update(marks[d] + b" ".join(split[k : k + length]) for d, k in zip(words.text[firsts].tolist(), firsts.tolist()))
                if len(found) >= HELD_PHRASES:  # the more frequent half stays, since it is likely to come again
                    middle = np.median(np.fromiter(found.values(), np.int64, len(found)))
                    yield from rows([k for k, n in found.items() if n <= middle])
        yield from rows(list(found))

    counted = docs.mapInPandas(count, "lang string, n_words int, phrase binary, n long")
    sums = counted.groupBy("lang", "n_words", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    return stored(sums.filter((F.col("n_words") == 0) | (F.col("n") >= support)), "phrase-counts")


def collocations(docs: DataFrame, support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """The top phrases of 2 to LONGEST words of each language by how rarely their parts stand apart.

    A phrase found a times scores 2,000,000 a / (l + r), rounded down, where l and r count
    its parts at the cut that scores lowest, the first of equal ones. Phrases that mostly
    (80 %) stand within one longer phrase are left out. Null texts hold no words, null
    languages are one language 'und', and repeated rows count again. Columns other than
    text and lang are ignored; an empty table gives no rows.
    """
    counts = phrase_counts(docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")), support)
    parts = counts.filter("n_words > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    candidates = counts.filter("n_words > 1").withColumn("words", words)
    inner = candidates.filter("n_words > 2").select("lang", F.col("n").alias("longest"), "words", "n_words", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("size"))
    inner = inner.select("lang", "longest", "words", "size", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)).alias("at"))
    inner = inner.groupBy("lang", F.concat_ws(" ", F.slice("words", F.col("at"), F.col("size"))).alias("phrase")).agg(F.max("longest").alias("longest"))
    alone = candidates.join(inner, ["lang", "phrase"], "left").filter("longest is null or 100 * cast(longest as decimal(20)) < 80 * cast(n as decimal(20))")

    cuts = alone.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.concat_ws(" ", F.slice("words", F.lit(1), F.col("cut"))), "right": F.concat_ws(" ", F.slice("words", F.col("cut") + 1, F.size("words")))}).drop("words")
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    score = F.expr("2000000 * cast(a as decimal(20)) div (cast(l as decimal(20)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("x")).select("lang", "phrase", "a", "x.l", "x.r", "x.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's phrases are ranked in parts first, so that no task gets all of them.
    part = F.pmod(F.xxhash64("phrase"), F.lit(200))
    for group in (["lang", part], ["lang"]):
        lowest = lowest.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    totals = counts.filter("n_words = 0").select("lang", F.col("n").alias("total"))
    return lowest.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def collocations_of_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """The most tightly bound phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
