"""Pack documents of token ids into as few fixed-length sequences as possible.

Rows without an id are left out.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.encoding import word_encoder
from varejo.llm.storage import stored

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 10_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode whole texts and cut only those longer than capacity, into pieces of capacity.

    Null texts count as empty: one piece that holds the end id.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = encoder.encode(text, end_id)
                rows += [(doc_id, k, at, len(part := ids[at : at + capacity]), zlib.crc32(part.astype("<u4").tobytes())) for k, at in enumerate(range(0, len(ids), capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").filter("doc_id is not null").mapInPandas(cut, PIECES)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length, from 1 to capacity.

    Each bin takes the largest piece that fits until none does. While it has a gap,
    its smallest piece gives way to the two unpacked ones that fill the room best,
    if they fill it better.
    """
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    first = np.append(0, np.cumsum(left))[:-1]  # where each length's pieces begin in order
    sizes = np.arange(capacity + 1)
    floor = np.maximum.accumulate(np.where(left > 0, sizes, 0))  # largest unpacked length up to each size
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def change(size: int, by: int) -> None:
        left[size] += by
        if left[size] == 0 or (by > 0 and left[size] == 1):
            end = size + 1
            while end <= capacity and left[end] == 0:
                end += 1
            floor[size:end] = size if by > 0 else floor[size - 1]

    number = 0
    while floor[capacity]:
        taken, gap = [], capacity
        while size := int(floor[gap]):
            taken.append(size)
            change(size, -1)
            gap -= size
        if gap and floor[capacity]:
            room = gap + taken[-1]
            one = sizes[1:room]
            one = one[left[1:room] > 0]
            two = floor[room - one]
            two = np.where((two == one) & (left[one] < 2), floor[one - 1], two)
            both = np.where(two > 0, one + two, 0)
            if len(both) and both.max() > taken[-1]:
                best = int(both.argmax())
                change(taken.pop(), 1)
                for size in (int(one[best]), int(two[best])):
                    taken.append(size)
                    change(size, -1)
        at = 0
        for size in taken:
            row = order[first[size]]
            first[size] += 1
            bins[row], offsets[row] = number, at
            at += size
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces of doc_id, piece and length (1 to capacity).

    Pieces are dealt by hash into groups of about GROUP_PIECES that are packed alone;
    each group can leave one sequence part empty, under one in a thousand.
    """
    groups = pieces.count() // GROUP_PIECES + 1

    def one_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"])
        bins, offsets = best_two_fit(rows.length.to_numpy(), capacity)
        return rows.assign(sequence_id=bins * groups + rows["_group"], offset=offsets).drop(columns="_group")

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(one_group, schema)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents, each ended by id 1, into sequences of SEQUENCE_TOKENS."""
    return pack(stored(token_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 1), "pieces"))


def pack_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the whole documents table."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
