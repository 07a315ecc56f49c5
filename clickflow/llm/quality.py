"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import mix, text_blocks, word_hashes, word_spans

_CLASSES = 6
_BYTE_CLASS = np.full(256, _CLASSES - 1, np.uint8)
_BYTE_CLASS[ord("a") : ord("z") + 1] = 0
_BYTE_CLASS[ord("A") : ord("Z") + 1] = 1
_BYTE_CLASS[ord("0") : ord("9") + 1] = 2
_BYTE_CLASS[128:] = 0
_BYTE_CLASS[[0x20, *range(9, 14)]] = 3
_BYTE_CLASS[[ord(c) for c in ".,;:'\"-()?"]] = 4


class LineModel(NamedTuple):
    """Weights of the field: a line's own and its neighbours' features, and the steps between labels."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line that holds a word, and each row's bounds in them.

    A row without words has one line of length 0 with zero features.
    """
    starts, ends, row_words = word_spans(data, offsets)
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows), np.diff(row_words))
    breaks = np.cumsum(data == 0x0A, dtype=np.int64)
    line = breaks[starts] if len(starts) else np.empty(0, np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (line[1:] != line[:-1]) | (row[1:] != row[:-1])
    begins = np.flatnonzero(new)
    lines = np.bincount(row[begins], minlength=rows)
    bounds = np.concatenate(([0], np.cumsum(np.maximum(lines, 1))))
    features = np.zeros((bounds[-1], 11), np.float32)
    length = np.zeros(bounds[-1])
    if len(begins):
        n_words = np.diff(np.append(begins, len(starts)))
        first, last = starts[begins], ends[begins + n_words - 1]
        size = last - first
        words = word_hashes(data, starts, ends)
        kinds = _BYTE_CLASS[data]
        shares = []
        for kind in range(_CLASSES):
            upto = np.concatenate(([0], np.cumsum(kinds == kind, dtype=np.int64)))
            shares.append((upto[last] - upto[first]) / size)
        again = np.zeros(len(words))
        for back in range(1, 4):
            again[back:] = np.maximum(again[back:], (words[back:] == words[:-back]) & (row[back:] == row[:-back]))
        place = np.arange(len(words)) - np.repeat(begins, n_words)
        content = np.add.reduceat(mix(words + place.astype(np.uint64)), begins) + row[begins].astype(np.uint64)
        _, group, copies = np.unique(content, return_inverse=True, return_counts=True)
        own = np.stack(
            [*shares, np.add.reduceat(again, begins) / n_words, copies[group] > 1, np.log1p(n_words), (size - n_words + 1) / n_words / 8, np.ones(len(size))],
            axis=1,
        )
        at = np.arange(len(begins)) + np.repeat(np.cumsum(lines == 0) - (lines == 0), lines)
        features[at], length[at] = own, size
    return features, length, bounds


def _with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return np.concatenate([features, before, after], axis=1)


def _marginals(scores: np.ndarray, steps: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of steps between labels, over all rows.

    Lines at the same place of their rows are handled together, longest rows first.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    begins, sizes = bounds[:-1][order], counts[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    factor = np.exp(steps - steps.max())
    local = np.stack([1 / (1 + np.exp(np.clip(scores, -50, 50))), 1 / (1 + np.exp(-np.clip(scores, -50, 50)))], 1)
    forward, backward = np.empty_like(local), np.ones_like(local)
    for t, n in enumerate(active):
        at = begins[:n] + t
        now = local[at] * (forward[at - 1] @ factor if t else 1)
        forward[at] = now / now.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = begins[: active[t]] + t
        ahead = local[at] * backward[at]
        both = forward[at - 1][:, :, None] * factor * ahead[:, None, :]
        expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
        now = ahead @ factor.T
        backward[at - 1] = now / now.sum(1, keepdims=True)
    joint = forward * backward
    return joint[:, 1] / joint.sum(1), expected


def fit_lines(features: np.ndarray, bounds: np.ndarray, good: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> LineModel:
    """Fits the field to documents whose lines all carry the document's label, by gradient ascent on its likelihood."""
    x = _with_neighbours(features, bounds)
    mean, scale = x.mean(0), x.std(0)
    constant = scale < 1e-6
    mean[constant], scale[constant] = 0, 1
    x = (x - mean) / scale
    counts = np.diff(bounds)
    label = np.repeat(good, counts).astype(float)
    share = np.repeat(1 / counts, counts)
    observed = np.array([[((counts - 1) * (1 - good)).sum(), 0], [0, ((counts - 1) * good).sum()]])
    size = len(good)
    parameters = np.zeros(x.shape[1] + 4)
    moment, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for t in range(1, steps + 1):
        weights, between = parameters[:-4], parameters[-4:].reshape(2, 2)
        chance, expected = _marginals(x @ weights, between, bounds)
        slope = np.concatenate([x.T @ ((label - chance) * share), ((observed - expected) / max(1.0, counts.mean())).ravel()]) / size
        slope -= penalty * parameters
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        parameters = parameters + 0.1 * (moment / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return LineModel(mean, scale, parameters[:-4], parameters[-4:].reshape(2, 2))


def score_rows(model: LineModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each row's share of text in good lines: the lines' marginals weighted by length."""
    features, length, bounds = line_features(data, offsets)
    x = (_with_neighbours(features, bounds) - model.mean) / model.scale
    chance, _ = _marginals(x @ model.weights, model.steps, bounds)
    weight = length + 1
    return np.clip(np.add.reduceat(chance * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1]), 0, 1)


def fit_quality(labelled: DataFrame, text_column: str, label_column: str, max_documents: int = 6000) -> LineModel:
    """Fits the model to labelled documents (1 good, 0 bad; others are left out).

    At most `max_documents` are used, drawn by a hash of their text, so the fit needs bounded memory.
    Without any label every document is taken to be good.
    """
    drawn = (
        labelled.where(F.col(label_column).isin(0, 1))
        .select(F.coalesce(text_column, F.lit("")).alias("text"), F.col(label_column).cast("int").alias("good"))
        .orderBy(F.xxhash64("text"), "text", "good")
        .limit(max_documents)
    )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                features, _, bounds = line_features(data, offsets)
                yield pa.record_batch(
                    {"good": rows.column("good"), "lines": pa.array([features[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())}
                )

    found = drawn.mapInArrow(measured, "good int, lines binary").toArrow()
    if not len(found):
        features = np.zeros((1, 11), np.float32)
        return fit_lines(features, np.array([0, 1]), np.ones(1), steps=1)
    lines = [np.frombuffer(x, np.float32).reshape(-1, 11) for x in found.column("lines").to_pylist()]
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in lines])))
    return fit_lines(np.concatenate(lines), bounds, found.column("good").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: LineModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """The documents with a quality score from 0 (bad) to 1 (good); a column of that name is replaced.

    Null and empty texts count as one empty line.
    """
    schema = docs.drop(score_column).schema.add(score_column, "double")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text_column):
                yield pa.record_batch([*rows.columns, pa.array(score_rows(model, data, offsets))], names=schema.names)

    return docs.drop(score_column).mapInArrow(scored, schema)


def _fold(id_column: str) -> F.Column:
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5


def learnt_quality(spark: SparkSession, folder: str) -> LineModel:
    """The model learnt from labelled documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").where(_fold("doc_id") != 0)
    drawn = labels.select("doc_id", "quality").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(6000)
    return fit_quality(docs.join(F.broadcast(drawn), "doc_id"), "text", "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out of the fit."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, learnt_quality(spark, folder)).select(
        "doc_id", F.coalesce(_fold("doc_id") == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
