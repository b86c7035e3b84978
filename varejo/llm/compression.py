"""Quality scores from how well dictionaries of good and bad text compress a text.

Rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.labelled import held_out, training_sample

PER_CLASS, MOST_CHARS = 2000, 200_000
DICTIONARY_BYTES, LEVEL, PIECE = 110_000, 3, 500


@dataclass
class CompressionModel:
    """Dictionaries of bad and good text (none: no training text) and calibration weights."""

    dictionaries: tuple[bytes | None, bytes | None]
    weights: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor for each dictionary; not to be shared between processes."""
        plain = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        return [zstandard.ZstdCompressor(**plain, dict_data=zstandard.ZstdCompressionDict(d)) if d else zstandard.ZstdCompressor(**plain) for d in self.dictionaries]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Calibrated probability that a text is good."""
        return 1 / (1 + np.exp(-np.clip(terms((features - self.center) / self.scale) @ self.weights, -30, 30)))


def terms(x: np.ndarray) -> np.ndarray:
    """A constant, the features and their products."""
    i, j = np.triu_indices(x.shape[1])
    return np.hstack([np.ones((len(x), 1)), x, x[:, i] * x[:, j]])


def measure(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, float, float]:
    """Normalised difference of the compressed sizes, compressed share, and log length.

    The whole text is compressed in pieces, so that each piece meets the dictionary
    and not the text's own past. Null reads as empty.
    """
    raw = (text or "").encode("utf-8", "replace")
    bad, good = (sum(len(c.compress(raw[i : i + PIECE])) for i in range(0, max(1, len(raw)), PIECE)) for c in compressors)
    return (bad - good) / min(bad, good), min(bad, good) / (len(raw) + 10), float(np.log(len(raw) + 10))


def train(sample: pd.DataFrame) -> CompressionModel:
    """Build dictionaries from half of the sample's text and calibrate on the other half.

    The sample has text and label (0, 1). Without both labels every text scores the
    share of good rows, or 0.5 without rows.
    """
    sample = sample.sample(frac=1, random_state=5).reset_index(drop=True)
    half, made = sample.index % 2 == 0, []
    for label in (0, 1):
        texts = [t.encode("utf-8", "replace") for t in sample.text[half & (sample.label == label)]]
        pieces = [t[i : i + 1000] for t in texts for i in range(0, len(t), 1000)]
        try:
            made.append(zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes())
        except (zstandard.ZstdError, ValueError):  # too little text to choose from: take all of it
            made.append(b"".join(pieces)[-DICTIONARY_BYTES:] or None)
    model = CompressionModel(tuple(made), np.zeros(10), np.zeros(3), np.ones(3))
    if sample.label.nunique() < 2:
        model.weights[0] = 0 if sample.empty else 3 * (2 * sample.label[0] - 1)
        return model
    compressors = model.compressors()
    x = np.array([measure(t, compressors) for t in sample.text[~half]])
    y = sample.label[~half].to_numpy()
    model.center, model.scale = x.mean(0), x.std(0) + 1e-9
    features = terms((x - model.center) / model.scale)
    ridge = 0.1 * np.eye(features.shape[1])
    loss = lambda w: np.logaddexp(0, (1 - 2 * y) * (features @ w)).sum() + w @ ridge @ w / 2
    for _ in range(50):  # Newton's steps of a ridge logistic regression, halved until they help
        p = 1 / (1 + np.exp(-np.clip(features @ model.weights, -30, 30)))
        step = np.linalg.solve(features.T * (p * (1 - p)) @ features + ridge, features.T @ (y - p) - ridge @ model.weights)
        while loss(model.weights + step) > loss(model.weights) and np.abs(step).max() > 1e-6:
            step = step / 2
        model.weights = model.weights + step
    return model


def score_documents(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """doc_id and score of every whole text."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = model.compressors()
        for batch in batches:
            found = np.array([measure(t, compressors) for t in batch.text]).reshape(-1, 3)
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": model.scores(found)})

    return docs.select("doc_id", "text").filter("doc_id is not null").mapInPandas(score, "doc_id long, score double")


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the documents' quality labels and score all documents."""
    return score_documents(docs, train(training_sample(docs, labels, "quality", PER_CLASS, MOST_CHARS)))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more, all columns kept; each row is judged in place, without a join."""
    model = train(training_sample(docs, labels, "quality", PER_CLASS, MOST_CHARS))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            found = np.array([measure(t, compressors) for t in batch.column("text").to_pylist()]).reshape(-1, 3)
            yield batch.filter(pa.array(model.scores(found) >= 0.5))

    return docs.filter("doc_id is not null").mapInArrow(keep, docs.schema)


def quality_of_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the labelled documents that may be learned, then score all documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = scored(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
