"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is logistic regression trained by FTRL-proximal: every coordinate has its own
learning rate, and the L1 penalty leaves most weights exactly zero, so that what is sent
to the tasks that score is a short list of (feature, weight).

It is fitted on at most `max_rows` labelled rows, chosen by a hash of their id; every text
is scored whole. Null and empty texts get the score of a text without features. Labels
that are null or belong to no document are ignored. Repeated rows get equal scores.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.text import id_remainder, plain_words, texts
from quotelake.tables import read_table
from quotelake.workers import ship_package_by_value

ship_package_by_value()

#: Hashed feature space; feature 0 is the intercept.
BUCKETS = 1 << 22

#: Scores from here on count as toxic.
THRESHOLD = 0.3

#: Labelled documents the model is fitted on, at most.
MAX_TRAINING_ROWS = 16_000


class WordHashes(dict):
    """Word -> 32-bit hash, remembered per task."""

    def __missing__(self, word: bytes) -> int:
        self[word] = h = crc32(word)
        return h


def features(text: str, hashes: WordHashes) -> np.ndarray:
    """Buckets of the text's words, word pairs and pairs with one word between them, repeats included."""
    if len(hashes) > 1_000_000:
        hashes.clear()
    w = np.fromiter(map(hashes.__getitem__, plain_words(text)), np.uint64)
    pairs, skips = w[:-1] * np.uint64(0x9E3779B1) + w[1:], w[:-2] * np.uint64(0x85EBCA77) + w[2:] + np.uint64(1)
    mixed = np.concatenate((w, pairs, skips)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(42)).astype(np.int64)


def fit_ftrl(rows: list[tuple[np.ndarray, int]], epochs: int = 4, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 4.0, l2: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """(features, weights) that are not zero after `epochs` passes over (distinct features, label) rows."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at):
        zs = z[at]
        return np.where(np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for at, label in rows:
            w = weights(at)
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            root = np.sqrt(n[at])
            z[at] += g - (np.sqrt(n[at] + g * g) - root) / alpha * w
            n[at] += g * g
    used = np.flatnonzero(np.abs(z) > l1)
    return used, weights(used)


def _trainer(batches):
    hashes, rows = WordHashes(), []
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label")):
            rows.append((np.unique(np.append(features(text.as_py(), hashes), 0)), label.as_py()))
    used, weights = fit_ftrl(rows)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(weights, pa.float64())], names=["feature", "weight"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on up to `max_rows` labelled rows; returns its non-zero (features, weights).

    The bounded sample is fitted in one task, in the order of the ids' hashes.
    """
    chosen = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
              .withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id", "label").limit(max_rows))
    sample = texts(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")
    model = (sample.select("place", "doc_id", "text", "label").repartition(1).sortWithinPartitions("place", "doc_id")
             .select("text", "label").mapInArrow(_trainer, "feature long, weight double").toArrow())
    return model["feature"].to_numpy(), model["weight"].to_numpy()


def _scorer(model):
    def score(batches):
        used, weights = model.value
        table = np.zeros(BUCKETS, np.float32)
        table[used] = weights
        hashes, intercept = WordHashes(), float(table[0])
        for batch in batches:
            scores = []
            for text in batch.column(1):
                at = features(text.as_py(), hashes)
                hit = np.unique(at[table[at] != 0])
                total = float(table[hit[hit != 0]].sum()) + intercept
                scores.append(1.0 / (1.0 + np.exp(-min(max(total, -30.0), 30.0))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), *batch.columns[2:]],
                                             names=["doc_id", "score", *batch.schema.names[2:]])
    return score


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) per row: the model's probability that the text is toxic."""
    rows = texts(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(_scorer(shared), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], threshold: float = THRESHOLD,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, columns unchanged, whose text scores below `threshold`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = texts(docs, id_col, text_col, whole_row=True)
    scored = rows.mapInArrow(_scorer(shared), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, "
                             f"row {rows.schema['row'].dataType.simpleString()}")
    return scored.where(F.col("score") < threshold).select("row.*")


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels open to training: those outside the held-out quarter."""
    return labels.where(id_remainder(F.col("doc_id"), 4) != 2)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
