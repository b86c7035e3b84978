"""How the tokens of two tokenizers overlap, byte by byte, over a corpus.

Tokens must give the text back byte for byte, so the bytes they stand for tell where each
ends. Both tokenizers start a new token at each single space, so a text is aligned word by
word. The words that several texts bring anew are encoded together, many in one call.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.skew import with_values
from varejo.llm.storage import stored
from varejo.llm.workers import GAP, kept

#: Words kept from task to task, and as many older ones.
KNOWN_WORDS = 120_000
CALL_ROWS = 500
CALL_WORDS = 512
#: Characters of the texts, or one longer text, whose new words are gathered before they are encoded.
CALL_CHARS = 1 << 19
#: Pairs whose counts are broadcast: at most this many can be that frequent.
HOT_PAIRS = 100_000
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def printable_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Each id's bytes and their number."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = tokens
        self.lengths = np.array([len(t) for t in tokens])


class Aligner:
    """Aligns texts' tokens in a byte-level tokenizer (A, .json) and a sentencepiece model (B)."""

    def __init__(self, a: str, b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a), SentencePieceProcessor(model_file=b)
        self.a.encode_special_tokens = True
        table = printable_bytes()
        self.of_a = Vocabulary([bytes(table[c] for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.of_b = Vocabulary([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        # Each id as text, before another of its group and as the last one: A's ids, then B's.
        self.written = np.array([f"{k}{end}" for v, last in ((self.of_a, "|"), (self.of_b, ";")) for k in range(len(v.bytes)) for end in (",", last)], object)
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Align each word after a space; words without outer white space go many at a time."""
        plain = [w for w in words if w == w.strip()]
        for w in set(words).difference(plain):
            self._learn([w])
        for at in range(0, len(plain), CALL_WORDS):
            self._learn(plain[at : at + CALL_WORDS])

    def _learn(self, words: list[str]) -> None:
        """Keep (A tokens, B tokens, groups, links, groups as text, linked id pairs) of each word, or None if bytes differ."""
        text = " ".join(words)
        raw = f" {text}".encode()
        ids_a, ids_b = self.a.encode(f" {text}", add_special_tokens=False).ids, self.b.encode(text)
        if b"".join(map(self.of_a.bytes.__getitem__, ids_a)) != raw or b"".join(map(self.of_b.bytes.__getitem__, ids_b)) != raw:
            half = len(words) // 2
            if half:
                self._learn(words[:half])
                self._learn(words[half:])
            else:
                self.known[words[0]] = None
            return
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.of_a.lengths[ids_a]), np.cumsum(self.of_b.lengths[ids_b])
        ends_in_a, ends_in_b = np.zeros((2, len(raw) + 1), bool)
        ends_in_a[ends_a], ends_in_b[ends_b] = True, True
        last_a, last_b = ends_in_b[ends_a], ends_in_a[ends_b]  # whether a token is the last of its group
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        n_a, n_b = np.bincount(group_a), np.bincount(group_b)
        first_b = np.cumsum(n_b) - n_b
        times = n_b[group_a]
        partner = np.arange(times.sum()) + np.repeat(first_b[group_a] - np.cumsum(times) + times, times)
        pairs = np.repeat(ids_a, times) << 32 | ids_b[partner]
        # Each group's A ids, then its B ids.
        parts = np.empty(len(ids_a) + len(ids_b), np.int64)
        parts[np.arange(len(ids_a)) + first_b[group_a]] = 2 * ids_a + last_a
        parts[np.arange(len(ids_b)) + np.cumsum(n_a)[group_b]] = 2 * (len(self.of_a.bytes) + ids_b) + last_b
        # Groups, tokens and links before the end of each word.
        groups = np.searchsorted(ends_a[last_a], np.cumsum([len(w.encode()) + 1 for w in words])) + 1
        upto = [np.cumsum(n)[groups - 1] for n in (n_a, n_b, n_a * n_b)]
        parts, pairs = self.written[parts].tolist(), pairs.tobytes()
        g0 = x0 = y0 = n0 = 0
        for word, g, x, y, n in zip(words, groups.tolist(), *(u.tolist() for u in upto)):
            self.known[word] = x - x0, y - y0, g - g0, n - n0, "".join(parts[x0 + y0 : x + y]), pairs[8 * n0 : 8 * n]
            g0, x0, y0, n0 = g, x, y, n

    def align(self, texts: Iterable[str | None]) -> Iterator[tuple]:
        """The columns of ALIGNED from n_a on, for each text."""
        held, size = [], 0
        for text in texts:
            if held and size + len(text or "") > CALL_CHARS:
                yield from self._align(held)
                held, size = [], 0
            held.append(GAP.split(text) if text else [])
            size += len(text or "")
        yield from self._align(held)

    def _align(self, texts: list[list[str]]) -> Iterator[tuple]:
        """The same for texts given as words."""
        every = set().union(*texts)
        new = every.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:  # words not used again are dropped the next time
            self.known, self.older, new = {}, self.known, every
        again = [w for w in new if w in self.older]
        self.known.update((w, self.older[w]) for w in again)
        self.learn(new.difference(again))
        for words in texts:
            found = [self.known[w] for w in words]
            if not found or None in found:
                yield 0, 0, 0, 0, "", [], []
                continue
            a, b, groups, links, parts, pairs = zip(*found)
            distinct, times = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
            yield sum(a), sum(b), sum(groups), sum(links), hashlib.sha256("".join(parts)[:-1].encode()).hexdigest(), distinct, times


def align_tokenizers(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Per row of docs: tokens in both tokenizers, their common groups, and how usual its linked id pairs are.

    A and B tokens are linked where they share a group, the bytes between two places at
    which tokens of both end. n_best counts links to one of the B ids that the most
    documents link to the same A id; count_sum adds up, over links, the documents that
    hold the pair. Null and empty texts, and texts that a tokenizer doesn't give back
    byte for byte, have zeros and ''. Repeated rows and null doc_ids keep their rows;
    other columns are ignored.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = kept(("aligner", a, b), lambda: Aligner(a, b))
        names = [c.split()[0] for c in ALIGNED.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), CALL_ROWS):
                own = batch.iloc[at : at + CALL_ROWS]
                yield pd.DataFrame([(r, i, *x) for r, i, x in zip(own.row, own.doc_id.astype("Int64"), aligner.align(own.text))], columns=names)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    aligned = stored(numbered.mapInPandas(align, ALIGNED), "aligned")
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs")), "pair-counts")
    of_a = F.shiftright("pair", 32)
    # One row per id of A's vocabulary.
    most = F.broadcast(counts.groupBy(of_a.alias("a")).agg(F.max("n_docs").alias("most")))
    rated = counts.join(most, of_a == F.col("a")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"), F.col("n_docs").alias("held"))
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))).alias("pair", "times"))
    sums = with_values(links, stored(rated, "rated-pairs"), "pair", "held", HOT_PAIRS).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")
    )
    return aligned.drop("pairs", "times").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")


def align_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """All documents' tokens in a byte-level and a sentencepiece vocabulary, aligned."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
