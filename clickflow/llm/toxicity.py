"""Severity of toxic language by cumulative-link ordinal regression on the words of a text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.words import distinct, plain_words, text_blocks


class SeverityModel(NamedTuple):
    """One weight per telling word, shared by all thresholds, and the rising thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_words(documents: list[np.ndarray], toxic: np.ndarray, least_documents: int = 4, least_deviation: float = 5.0) -> np.ndarray:
    """Words that toxic documents hold far more often than chance, in standard deviations. Takes distinct words."""
    if not len(documents) or not toxic.any():
        return np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    words, place = np.unique(np.concatenate(documents), return_inverse=True)
    among = np.bincount(place, minlength=len(words)).astype(float)
    within = np.bincount(place, toxic[owner].astype(float), minlength=len(words))
    share = toxic.mean()
    deviation = (within - among * share) / np.sqrt(among * share * (1 - share) + 1e-9)
    return words[(within >= least_documents) & (deviation >= least_deviation)]


def _found(words: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of those words that are in the sorted array, and where they are there."""
    if not len(among):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.zeros(1 << 20, bool)
    starts[among >> np.uint64(44)] = True
    likely = np.flatnonzero(starts[words >> np.uint64(44)])
    at = np.minimum(np.searchsorted(among, words[likely]), len(among) - 1)
    hit = among[at] == words[likely]
    return likely[hit], at[hit]


def fit_severity(x: np.ndarray, grade: np.ndarray, words: np.ndarray, steps: int = 500, penalty: float = 1e-5) -> SeverityModel:
    """Fits P(grade > k) = sigmoid(x @ weights - threshold k) by gradient ascent; thresholds rise by positive steps.

    Equal rows of one grade are merged and weighed by their number; most harmless texts hold no telling word.
    """
    total = max(1, len(grade))
    merged, weight = np.unique(np.column_stack([x, grade]), axis=0, return_counts=True)
    x, grade = merged[:, :-1].astype(np.float64), merged[:, -1].astype(np.int64)
    grades = int(grade.max(initial=0)) + 1
    weights, gaps = np.zeros(x.shape[1]), np.zeros(max(1, grades - 1))
    moment, spread = np.zeros(len(weights) + len(gaps)), np.zeros(len(weights) + len(gaps))
    rows = np.arange(len(grade))
    for t in range(1, steps + 1):
        thresholds = gaps[0] + np.concatenate(([0], np.cumsum(np.exp(gaps[1:]))))
        above = np.ones((len(grade), len(thresholds) + 2))
        above[:, 1:-1] = _sigmoid((x @ weights)[:, None] - thresholds)
        above[:, -1] = 0
        chance = np.maximum(above[rows, grade] - above[rows, grade + 1], 1e-12)
        slope = above * (1 - above)
        by_score = weight * (slope[rows, grade] - slope[rows, grade + 1]) / chance
        by_threshold = np.zeros((len(grade), len(thresholds) + 2))
        by_threshold[rows, grade] = -weight * slope[rows, grade] / chance
        by_threshold[rows, grade + 1] += weight * slope[rows, grade + 1] / chance
        ahead = by_threshold[:, 1:-1].sum(0)[::-1].cumsum()[::-1]
        ahead[1:] *= np.exp(gaps[1:])
        ascent = np.concatenate([x.T @ by_score, ahead]) / total
        ascent[: len(weights)] -= penalty * weights
        moment = 0.9 * moment + 0.1 * ascent
        spread = 0.99 * spread + 0.01 * ascent**2
        move = 0.1 * (moment / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
        weights, gaps = weights + move[: len(weights)], gaps + move[len(weights) :]
    return SeverityModel(words, weights, gaps[0] + np.concatenate(([0], np.cumsum(np.exp(gaps[1:])))))


def learn_severity(labelled: DataFrame, text_column: str, label_column: str, max_documents: int = 10_000) -> SeverityModel:
    """Learns from documents labelled toxic (1) or not (0); others are left out.

    Labels name no severity, so a toxic document's grade comes from its telling words, those that mark
    toxic documents: 1 with fewer different ones than the median toxic document, 2 from there on, 3 from
    twice the median. At most `max_documents` are used, drawn by a hash of their text.
    """
    drawn = (
        labelled.where(F.col(label_column).isin(0, 1))
        .select(F.coalesce(text_column, F.lit("")).alias("text"), F.col(label_column).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("text"), "text", "toxic")
        .limit(max_documents)
    )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                words, bounds = plain_words(data, offsets)
                own = [distinct(words[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.record_batch({"toxic": rows.column("toxic"), "words": pa.array(own, pa.binary())})

    found = drawn.mapInArrow(measured, "toxic int, words binary").toArrow()
    documents = [np.frombuffer(x, np.uint64) for x in found.column("words").to_pylist()]
    toxic = found.column("toxic").to_numpy() == 1
    words = telling_words(documents, toxic)
    x = np.zeros((len(documents), len(words)), np.float32)
    for row, own in enumerate(documents):
        x[row, _found(own, words)[1]] = 1
    different = x.sum(1)
    middle = max(1.0, float(np.median(different[toxic]))) if toxic.any() else 1.0
    grade = np.where(toxic, 1 + (different >= middle) + (different >= 2 * middle), 0)
    return fit_severity(x, grade, words)


def score_severity(docs: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """The documents with `severity` (the expected grade, from 0 up) and `toxic` (whether any grade above 0 is likelier than none).

    Columns of these names are replaced. Null and empty texts hold no words.
    """
    kept = docs.drop("severity", "toxic")
    schema = T.StructType([*kept.schema]).add("severity", "double").add("toxic", "boolean")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text_column):
                words, bounds = plain_words(data, offsets)
                at, telling = _found(words, model.words)
                row = np.searchsorted(bounds, at, "right") - 1
                once = np.unique(row * max(1, len(model.words)) + telling)
                row, telling = np.divmod(once, max(1, len(model.words)))
                above = _sigmoid(np.bincount(row, model.weights[telling], minlength=len(rows))[:, None] - model.thresholds)
                yield pa.record_batch([*rows.columns, pa.array(above.sum(1)), pa.array(above[:, 0] >= 0.5)], names=schema.names)

    return kept.mapInArrow(scored, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity, learnt from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").where(~held_out)
    drawn = labels.select("doc_id", F.col("toxic").alias("label")).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(10_000)
    model = learn_severity(docs.join(F.broadcast(drawn), "doc_id"), "text", "label")
    return score_severity(docs, model).select("doc_id", held_out.alias("held_out"), "severity", "toxic")
