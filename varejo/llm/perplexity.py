"""Reject documents by simple counts and by their perplexity under a word-pair model.

The model predicts each word from the one before it, with modified Kneser-Ney smoothing.
Spark counts the pairs of all documents, so the model grows with them. A pair is a 40-bit
hash; each task sends its distinct pairs as sorted arrays, one per slice of the hashes. They
cross the network once: the same shuffled arrays are first counted and then scored. A task
gets several slices and unpacks one at a time, so its memory does not grow with the corpus.
Tables by single word are hashed to 2^20 entries, so they fit every executor.

A pair counts once for each different word in front of it, less one; a sketch of 64 bits
estimates how many there are. A text is thus no evidence for itself, and neither are copies
of it.

Rows without an id are left out. Repeated rows each get a row of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from varejo.llm.storage import stored
from varejo.llm.words import AS_WRITTEN, CHUNK_TEXTS, LETTERS, Words, chunks, mixed, windows
from varejo.llm.workers import release_memory

WORD_BITS = 20
WORDS, PAIRS = 1 << WORD_BITS, 1 << 2 * WORD_BITS
#: An odd factor spreads pairs evenly over the hashes; its inverse gives them back.
FACTOR = 0x9E3779B97F4A7C15 % PAIRS
BACK = pow(FACTOR, -1, PAIRS)
#: A pair found in a text is one number: 40 bits of hash, 18 for the text's place in its block, 6 for the mark.
MARK_BITS, TEXT_BITS = 6, 18
REST = np.uint64(MARK_BITS + TEXT_BITS)
#: Bytes of text whose pairs are sorted together.
BLOCK_BYTES = 16 << 20
#: Bytes of all texts for each slice of the hashes, and for each task that scores slices.
SLICE_BYTES = 16 << 20
TASK_BYTES = 256 << 20
LEAST_TASKS = 32
WINDOW = 8
#: How many spreads and standard errors a text may lie from its language's median.
LOWER, UPPER = 4.0, 4.0
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
RANKS = 16
ARRAYS = pa.schema([("block", pa.int64()), ("slice", pa.int32()), *[(c, pa.binary()) for c in ("pairs", "marks", "times", "texts", "documents")]])


def expected_words() -> np.ndarray:
    """How many different words set a given number of the 64 bits of marks, on average."""
    words = np.geomspace(1, WORDS, 2000)
    chances = np.append(0.5 ** np.arange(1, RANKS), 0.5 ** (RANKS - 1)) / 4
    return np.interp(np.arange(65), (4 * (1 - (1 - chances[:, None]) ** words)).sum(0), words).round().astype(np.int64)


EXPECTED = expected_words()


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte place by byte place."""
    places = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(1).compress(places.tobytes())


def unpacked(raw: bytes) -> np.ndarray:
    """The numbers that packed was given."""
    places = np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(places.T).view("<u8").ravel()


def mark_numbers(words: np.ndarray) -> np.ndarray:
    """Which of 64 bits stands for each word, in four groups of bits that are each half as likely as the one before."""
    rest = words >> np.uint64(2)
    zeros = np.bitwise_count((rest & (~rest + np.uint64(1))) - np.uint64(1))
    return np.minimum(zeros, RANKS - 1).astype(np.uint8) * np.uint8(4) + (words % np.uint64(4)).astype(np.uint8)


def marks(words: np.ndarray) -> np.ndarray:
    """The bit of each word.

    Joined by OR, they count different words the same however the documents are spread over tasks.
    """
    return np.uint64(1) << mark_numbers(words).astype(np.uint64)


def word_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: the hash of the pair it ends, the word before the pair, and its text."""
    words = Words(texts, LETTERS)
    own = words.hashes() >> np.uint64(64 - WORD_BITS)
    first = words.firsts[:-1][words.counts > 0]
    before = np.append(np.uint64(0), own)[:-1]
    before[first] = 0
    earlier = np.append(np.uint64(0), before)[:-1]
    earlier[first] = 0
    return (before * np.uint64(WORDS) + own) * np.uint64(FACTOR) % np.uint64(PAIRS), earlier, words.text


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def base_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts of words, symbols, repeated lines and words in repeated windows of each text."""
    words = Words(texts, AS_WRITTEN)
    begins = np.append(0, words.text_ends[:-1])
    raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    add = lambda x: np.add.reduceat(x, begins, dtype=np.int64)
    hashes, places = windows(words.hashes(), words.counts, WINDOW)
    keys = mixed(hashes + words.text[places].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = places[order[np.append(same, False) | np.append(False, same)]] if len(keys) else places
    cover = np.bincount(twice, minlength=len(words.text) + 1) - np.bincount(twice + WINDOW, minlength=len(words.text) + 1)[: len(words.text) + 1]
    repeated = words.text[np.cumsum(cover)[:-1] > 0]
    return {
        "n_words": words.counts, "word_chars": add((words.bytes != 0) & ((raw & 0xC0) != 0x80)), "n_symbols": add(SYMBOLS[raw]),
        "n_dup_lines": np.array([repeated_lines(t) for t in texts]), "n_repeat_words": np.bincount(repeated, minlength=len(texts)),
    }


def pair_slices(found: list[np.ndarray], slices: int) -> Iterator[dict]:
    """The distinct pairs of a block in each slice of the hashes that has any, and always in the first; found is emptied."""
    every = np.concatenate(found)
    found.clear()
    every.sort()
    cuts = np.append(np.searchsorted(every, np.arange(slices, dtype=np.uint64) * np.uint64(PAIRS // slices) << REST), len(every))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a < b or k == 0:
            own = every[a:b]
            pairs, before = own >> REST, np.uint64(1) << (own & np.uint64((1 << MARK_BITS) - 1))
            begins = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
            yield {
                "slice": k, "pairs": packed(np.diff(pairs[begins], prepend=np.uint64(0))),
                "marks": packed(np.bitwise_or.reduceat(before, begins) if a < b else before),
                "times": packed(np.diff(begins, append=len(own))), "texts": packed(own >> np.uint64(MARK_BITS) & np.uint64((1 << TEXT_BITS) - 1)), "documents": None,
            }


def pair_arrays(docs: DataFrame, slices: int) -> DataFrame:
    """The distinct pairs of each block of documents, a row per slice of the hashes.

    marks: those of the words before each pair; times: how often each pair occurs; texts: where; and, once per block, its documents.
    """

    def block(number: int, rows: list[pd.DataFrame], found: list[np.ndarray]) -> pa.RecordBatch:
        out = [{"block": number, **own} for own in pair_slices(found, slices)]
        kept = BytesIO()
        pd.concat(rows, ignore_index=True).to_feather(kept)
        out[0]["documents"] = kept.getvalue()
        return pa.RecordBatch.from_pylist(out, ARRAYS)

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, found, n, held = TaskContext.get().partitionId() << 32, [], [], 0, 0
        for batch in batches:
            at = 0
            # Texts are decoded as they are needed, not a whole batch at once.
            for part in chunks(text.as_py() for text in batch["text"]):
                keys, earlier, texts = word_pairs(part)
                found.append(keys << REST | (texts + n).astype(np.uint64) << np.uint64(MARK_BITS) | mark_numbers(earlier))
                own = batch.select(["doc_id", "lang"]).slice(at, len(part)).to_pandas()
                rows.append(own.assign(**base_counts(part), spoken=np.bincount(texts, minlength=len(part))))
                at, n, held = at + len(part), n + len(part), held + sum(map(len, part))
                if held >= BLOCK_BYTES or n + CHUNK_TEXTS > 1 << TEXT_BITS:
                    yield block(number, rows, found)
                    number, rows, found, n, held = number + 1, [], [], 0, 0
            del batch
            release_memory()
        if found:
            yield block(number, rows, found)
            release_memory()

    return docs.select("doc_id", "lang", "text").filter("doc_id is not null").mapInArrow(arrays, "block long, slice int, pairs binary, marks binary, times binary, texts binary, documents binary")


def by_slice(rows: Iterator[Row]) -> Iterator[pd.DataFrame]:
    """A task's rows, slice by slice; those that wait stay packed."""
    slices: dict[int, list[Row]] = {}
    for r in rows:
        slices.setdefault(r.slice, []).append(r)
    for k in list(slices):
        yield pd.DataFrame(slices.pop(k), columns=["block", "slice", "pairs", "marks", "times", "texts", "documents"])


def evidence(own: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a slice, their counts, and where each of the rows' pairs stands among them."""
    pairs = np.concatenate([np.cumsum(unpacked(x), dtype=np.uint64) for x in own.pairs])
    keys, at = np.unique(pairs, return_inverse=True)
    before = np.zeros(len(keys), np.uint64)
    np.bitwise_or.at(before, at, np.concatenate([unpacked(x) for x in own.marks]))
    return keys, EXPECTED[np.bitwise_count(before)] - 1, at


def both_words(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and second word of each pair."""
    pairs = (keys * np.uint64(BACK) % np.uint64(PAIRS)).astype(np.int64)
    return pairs >> WORD_BITS, pairs % WORDS


def discounts(levels: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more, from how many have each count."""
    n1, n2, n3, n4 = np.maximum(1, levels[1:5]).astype(float)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.2, 0.3], [0, 0.9, 1.8, 2.7])


@dataclass
class WordTables:
    """What the model knows of single words: all pairs they begin, the share left for new ones, their own probability."""

    cuts: np.ndarray
    totals: np.ndarray
    rest: np.ndarray
    alone: np.ndarray

    def costs(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Negative log probability of each pair's second word after its first."""
        first, second = both_words(keys)
        seen = (counts - self.cuts[np.minimum(counts, 3)]) / np.maximum(1, self.totals[first])
        return -np.log(seen + self.rest[first] * self.alone[second])


def word_tables(sums: np.ndarray) -> WordTables:
    """Tables from the sums that count_words returns."""
    totals, ones, twos, more, ends, levels = sums.astype(np.int64)
    cuts = discounts(levels)
    rest = np.where(totals > 0, (cuts[1] * ones + cuts[2] * twos + cuts[3] * more) / np.maximum(1, totals), 1)
    own = discounts(np.bincount(np.minimum(ends, 5), minlength=6))[np.minimum(ends, 3)]
    whole = max(1, ends.sum())
    alone = (ends - own) / whole + (own.sum() / whole if ends.any() else 1) / WORDS
    return WordTables(cuts, totals.astype(np.float32), rest.astype(np.float32), alone.astype(np.float32))


def count_words(arrays: RDD) -> np.ndarray:
    """Per word: its pairs' counts, how many are 1, 2 and more, and the pairs it ends; last, how many pairs have each count.

    Each task adds up its slices, and tasks add up in a tree, so the driver gets a few rows of fixed size.
    """

    def count(rows: Iterator[Row]) -> Iterator[list[bytes]]:
        sums = np.zeros((6, WORDS), np.int64)
        for own in by_slice(rows):
            keys, n, _ = evidence(own)
            first, second = both_words(keys[n > 0])
            n = n[n > 0]
            for k, (words, weights) in enumerate([(first, n), (first[n == 1], None), (first[n == 2], None), (first[n > 2], None), (second, None), (np.minimum(n, 5), None)]):
                sums[k] += np.bincount(words, weights, WORDS).astype(np.int64)
        yield [packed(own) for own in sums]
        del sums
        release_memory()

    def add(some: list[bytes], more: list[bytes]) -> list[bytes]:
        return [packed(unpacked(a) + unpacked(b)) for a, b in zip(some, more)]

    return np.stack([unpacked(own) for own in arrays.mapPartitions(count).treeReduce(add)])


MEASURES = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, surprise double, error double"


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every whole text and its surprise: negative log probability per word of letters or digits."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(LEAST_TASKS, 1 << (size // TASK_BYTES).bit_length())
    slices = max(tasks, 1 << (size // SLICE_BYTES).bit_length())
    # Both steps use one RDD, so the second finds the shuffled arrays of the first.
    arrays = pair_arrays(docs, slices).repartitionById(tasks, F.col("slice") % tasks).rdd
    shared = docs.sparkSession.sparkContext.broadcast(word_tables(count_words(arrays)))

    def score(rows: Iterator[Row]) -> Iterator[tuple]:
        sums: dict[int, list[np.ndarray]] = {}
        for own in by_slice(rows):
            keys, n, at = evidence(own)
            costs, begin = shared.value.costs(keys, n)[at], 0
            for r in own.itertuples():
                times, texts = unpacked(r.times).astype(np.int64), unpacked(r.texts).astype(np.int64)
                each = np.repeat(costs[begin : begin + len(times)], times)
                begin += len(times)
                if r.documents is not None:
                    yield r.block, None, None, r.documents
                held = sums.setdefault(r.block, [np.zeros(0, np.float32)] * 2)
                for k, weights in enumerate((each, each**2)):
                    found = np.bincount(texts, weights, len(held[k])).astype(np.float32)
                    found[: len(held[k])] += held[k]
                    held[k] = found
        for block, (costs, squares) in sums.items():
            yield block, costs.tobytes(), squares.tobytes(), None
        release_memory()

    def finish(own: pd.DataFrame) -> pd.DataFrame:
        rows = pd.read_feather(BytesIO(own.documents.dropna().iloc[0]))
        total, squares = np.zeros(len(rows)), np.zeros(len(rows))
        for sums, parts in ((total, own.costs), (squares, own.squares)):
            for part in parts.dropna():
                part = np.frombuffer(part, np.float32)
                sums[: len(part)] += part
        n = np.maximum(1, rows.spoken)
        return rows.drop(columns="spoken").assign(surprise=total / n, error=np.sqrt(np.maximum(0, squares - total**2 / n)) / n)

    scored = docs.sparkSession.createDataFrame(arrays.mapPartitions(score), "block long, costs binary, squares binary, documents binary")
    return scored.groupBy("block").applyInPandas(finish, MEASURES)


def judge(docs: DataFrame) -> DataFrame:
    """Counts, base_failed, surprise and kept for every document of doc_id, text and lang.

    base_failed: under 20 words, or over 30 % of the words in repeated windows. Of the
    rest, documents outside their language's band of surprise are rejected too; a null
    language is a language of its own. Null texts are empty and fail.
    """
    found = stored(measure(docs), "measures")
    found = found.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    passed = found.filter("not base_failed")
    middles = passed.groupBy(F.col("lang").alias("_lang")).agg(F.percentile_approx("surprise", 0.5, 10_000).alias("middle"))
    # Language codes are few; adaptive execution broadcasts their bands when they are small.
    far = passed.join(middles, F.col("lang").eqNullSafe(F.col("_lang"))).select("_lang", "middle", F.abs(F.col("surprise") - F.col("middle")).alias("far"))
    bands = far.groupBy("_lang").agg(F.first("middle").alias("middle"), (1.4826 * F.percentile_approx("far", 0.5, 10_000)).alias("spread"))
    room = F.col("spread") + F.col("error")
    inside = (F.col("surprise") >= F.col("middle") - LOWER * room) & (F.col("surprise") <= F.col("middle") + UPPER * room)
    return found.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).drop("_lang")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, all columns kept."""
    return docs.join(judge(docs).filter("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def rules_over_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the whole documents table."""
    found = judge(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "surprise", "error", "middle", "spread")
