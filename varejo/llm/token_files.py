"""Token-id files: one id array per segment, with Elias-Fano coded document ends.

A segment is a Parquet row, so any store that Spark can write holds the files.
Ends of documents are split into low bits, packed side by side, and high bits in
unary; the position of the k-th one bit gives the k-th end back.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varejo.llm.encoding import word_encoder
from varejo.llm.storage import new_folder

SEGMENT_IDS = 1 << 20
SEGMENT = "first_doc long, doc_ids binary, id_bytes int, ids binary, n_ids long, n_docs long, low_bits int, low binary, high binary"


def elias_fano(ends: np.ndarray) -> tuple[int, bytes, bytes]:
    """(low bit count, packed low bits, unary high bits) of a rising, non-empty array."""
    ends = ends.astype(np.uint64)
    width = max(0, int(ends[-1] // len(ends)).bit_length() - 1)
    low = (ends[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    places = (ends >> np.uint64(width)).astype(np.int64) + np.arange(len(ends))
    high = np.zeros(places[-1] + 1, np.uint8)
    high[places] = 1
    return width, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes()


def select_ends(n: int, width: int, low: bytes, high: bytes) -> np.ndarray:
    """The n coded values, by selecting each one bit of the unary part."""
    places = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))[:n]
    bits = np.unpackbits(np.frombuffer(low, np.uint8))[: n * width].reshape(n, width).astype(np.int64)
    return ((places - np.arange(n)) << width) + bits @ (1 << np.arange(width, dtype=np.int64))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts in ascending doc_id order and write them to a new folder.

    Null texts count as empty and hold only the end id; rows without a doc_id are left out. Columns other than doc_id
    and text are ignored; an empty table gives an empty folder of files.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, names, arrays, held = word_encoder(tokenizer), [], [], 0
        wide = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else np.uint32

        def segment() -> pd.DataFrame:
            width, low, high = elias_fano(np.cumsum([len(a) for a in arrays]))
            return pd.DataFrame([(names[0], np.array(names, np.int64).tobytes(), np.dtype(wide).itemsize, np.concatenate(arrays).tobytes(), held, len(names), width, low, high)])

        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                names.append(doc_id)
                arrays.append(encoder.encode(text, end_id).astype(wide))
                held += len(arrays[-1])
                if held >= SEGMENT_IDS:
                    yield segment()
                    names, arrays, held = [], [], 0
        if names:
            yield segment()

    ordered = docs.select("doc_id", "text").filter("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(segments, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and the unsigned CRC-32 of its ids."""
    files = spark.read.parquet(path)
    # One narrow row per million ids passes this ordered sum.
    bases = files.select("first_doc", (F.coalesce(F.sum("n_ids").over(Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("base"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                ids = np.frombuffer(s.ids, f"<u{s.id_bytes}")
                ends = select_ends(s.n_docs, s.low_bits, s.low, s.high)
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                yield pd.DataFrame({"doc_id": np.frombuffer(s.doc_ids, np.int64), "first_doc": s.first_doc, "at": starts, "n_tokens": ends - starts, "ids_crc32": sums})

    read = files.mapInPandas(documents, "doc_id long, first_doc long, at long, n_tokens long, ids_crc32 long")
    return read.join(bases, "first_doc").select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files ending in id 2 and report what the files hold."""
    path = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 2)
    return read_token_files(spark, path)
