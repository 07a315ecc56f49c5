"""Benchmark items inside training documents: BM25 retrieval by block-max WAND, then a check of question and answer."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import distinct, plain_words, run_hashes, text_blocks

_K1, _B = 1.2, 0.75
_BLOCK = 32
_RUN = 5
_END = np.iinfo(np.int64).max


def _runs(words: np.ndarray) -> np.ndarray:
    return distinct(run_hashes(words, min(_RUN, len(words)))) if len(words) else np.empty(0, np.uint64)


@dataclass(frozen=True)
class Benchmark:
    """What BM25 needs to know of all items together: their number, mean length, and how many hold each word."""

    items: int
    mean_length: float
    terms: np.ndarray
    spread: np.ndarray

    def holding(self, terms: np.ndarray) -> np.ndarray:
        """How many items hold each of some words of the benchmark."""
        return self.spread[np.searchsorted(self.terms, terms)]


def benchmark_statistics(items: DataFrame) -> Benchmark:
    """The statistics of a table with a column `text`. Its distinct words come to the Spark driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                words, bounds = plain_words(data, offsets)
                held = np.unique(np.stack([np.repeat(np.arange(len(rows), dtype=np.uint64), np.diff(bounds)), words]), axis=1)[1]
                terms, spread = np.unique(held, return_counts=True)
                # The row without a term has the number of items and of all their words.
                yield pa.RecordBatch.from_pydict(
                    {"term": pa.array([None, *terms.view(np.int64).tolist()], pa.int64()), "items": pa.array([len(rows), *spread.tolist()], pa.int64()), "words": pa.array([len(words)] + [0] * len(terms), pa.int64())}
                )

    found = items.select("text").mapInArrow(counted, "term long, items long, words long").groupBy("term").agg(F.sum("items").alias("items"), F.sum("words").alias("words")).toArrow()
    whole, own = found.filter(pc.is_null(found["term"])), found.filter(pc.is_valid(found["term"]))
    number, words = (whole[name][0].as_py() if len(whole) else 0 for name in ("items", "words"))
    terms, spread = own["term"].to_numpy().view(np.uint64), own["items"].to_numpy()
    order = np.argsort(terms)
    return Benchmark(number, words / max(1, number), terms[order], spread[order])


class ItemIndex:
    """An inverted index of benchmark items whose entries are BM25 shares of an item's score against itself.

    So a passage that holds a whole item scores 1 with it. Lists are sorted by item and cut into
    blocks, each with its highest entry.
    """

    def __init__(self, items: pa.Table, benchmark: Benchmark):
        """Takes `item` (long) and `text` of some items, and the statistics of all of them.

        The answer is an item's last sentence, the question what precedes it.
        """
        self.items = items.column("item").to_numpy()
        texts = items.column("text").to_pylist()
        parts = []
        for text in texts:
            body = text.rstrip()
            cut = max(body.rfind(mark, 0, len(body) - 1) for mark in (". ", "? ", "! ", ".\n", "\n"))
            question, answer = (body[: cut + 1], body[cut + 1 :]) if cut > 0 else (body, body)
            parts.append([self._hashed(x) for x in (body, question, answer)])
        self.lengths = np.array([len(p[0]) for p in parts])
        self.longest = int(max(self.lengths, default=1)) or 1
        self.questions = [(_runs(q), min(_RUN, len(q))) for _, q, _ in parts]
        self.answers = [(_runs(a), min(_RUN, len(a))) for _, _, a in parts]
        owner = np.repeat(np.arange(len(parts)), self.lengths)
        words = np.concatenate([np.empty(0, np.uint64), *(p[0] for p in parts)])
        order = np.lexsort((owner, words))
        words, owner = words[order], owner[order]
        new = np.concatenate((np.ones(min(1, len(words)), bool), (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])))
        at = np.flatnonzero(new)
        times = np.diff(np.append(at, len(words)))
        words, self.owner = words[at], owner[at]
        self.terms, begins, spread = np.unique(words, return_index=True, return_counts=True)
        self.begins = np.append(begins, len(words))
        self._starts = np.zeros(1 << 20, bool)
        self._starts[self.terms >> np.uint64(44)] = True
        holding = benchmark.holding(self.terms)
        rarity = np.repeat(np.log1p((benchmark.items - holding + 0.5) / (holding + 0.5)), spread)
        size = self.lengths[self.owner] / max(1.0, benchmark.mean_length)
        entry = rarity * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * size))
        self.entry = entry / np.bincount(self.owner, entry, minlength=len(parts))[self.owner]
        self.highest = np.maximum.reduceat(self.entry, self.begins[:-1]) if len(words) else np.empty(0)
        self._owners, self._entries = self.owner.tolist(), self.entry.tolist()
        self._peaks = [
            max(self._entries[at : min(at + _BLOCK, end)]) for begin, end in zip(self.begins[:-1].tolist(), self.begins[1:].tolist(), strict=True) for at in range(begin, end)
        ]
        self._split_common(spread, len(parts))

    def _split_common(self, spread: np.ndarray, items: int) -> None:
        """Sets the terms in most items apart, as long as they make up at most a quarter of any item's score."""
        self.common = np.zeros(len(self.terms), bool)
        self.from_common = np.zeros(items)
        for term in np.argsort(-spread, kind="stable"):
            own = slice(self.begins[term], self.begins[term + 1])
            if spread[term] < 2 or (self.from_common[self.owner[own]] + self.entry[own]).max() > 0.25:
                break
            self.from_common[self.owner[own]] += self.entry[own]
            self.common[term] = True

    def promising(self, passage: np.ndarray, term: np.ndarray, threshold: float) -> np.ndarray:
        """The passages that could reach the threshold with some item if they held all its common terms.

        Takes distinct pairs of a passage and a term that it holds.
        """
        rare = ~self.common[term]
        passage, term = passage[rare], term[rare]
        if len(passage):
            begins = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
            bound = np.add.reduceat(self.highest[term], begins) + self.from_common.max()
            enough = np.repeat(bound >= threshold, np.diff(np.append(begins, len(passage))))
            passage, term = passage[enough], term[enough]
        counts = self.begins[term + 1] - self.begins[term]
        total = int(counts.sum())
        if not total:
            return passage[:0]
        at = np.repeat(self.begins[term] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(total)
        item = self.owner[at]
        keys = np.repeat(passage, counts) * len(self.items) + item
        order = np.argsort(keys)
        keys = keys[order]
        begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        score = np.add.reduceat(self.entry[at][order], begins)
        keys = keys[begins]
        return distinct(keys[score + self.from_common[keys % len(self.items)] >= threshold - 1e-9] // len(self.items))

    @staticmethod
    def _hashed(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        return plain_words(data, np.array([0, len(data)]))[0]

    def find_terms(self, words: np.ndarray) -> np.ndarray:
        """Each word's place among the terms, or -1."""
        if not len(self.terms):
            return np.full(len(words), -1)
        found = np.full(len(words), -1)
        likely = np.flatnonzero(self._starts[words >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.terms, words[likely]), len(self.terms) - 1)
        found[likely] = np.where(self.terms[at] == words[likely], at, -1)
        return found

    def retrieve(self, terms: np.ndarray, threshold: float) -> list[int]:
        """All items whose score with these distinct terms is at least the threshold, by block-max WAND."""
        owner, entry, peaks = self._owners, self._entries, self._peaks
        spans = zip(self.begins[terms].tolist(), self.begins[terms + 1].tolist(), self.highest[terms].tolist(), strict=True)
        lists = [[owner[begin], begin, end, high] for begin, end, high in spans]
        found = []
        while lists:
            lists.sort()
            bound, pivot = 0.0, None
            for k, x in enumerate(lists):
                bound += x[3]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot is None:
                break
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            score = near = 0.0
            beyond = lists[pivot + 1][0] if pivot + 1 < len(lists) else _END
            for x in lists[: pivot + 1]:
                if x[0] < item:
                    x[1] = bisect_left(owner, item, x[1], x[2])
                    x[0] = owner[x[1]] if x[1] < x[2] else _END
                if x[0] < _END:
                    near += peaks[x[1]]
                    if x[1] + _BLOCK < x[2]:
                        beyond = min(beyond, owner[x[1] + _BLOCK])
                    if x[0] == item:
                        score += entry[x[1]]
            if near >= threshold:
                beyond = item + 1
                if score >= threshold:
                    found.append(item)
            for x in lists[: pivot + 1]:
                if x[0] < beyond:
                    x[1] = bisect_left(owner, beyond, x[1], x[2])
                    x[0] = owner[x[1]] if x[1] < x[2] else _END
            lists = [x for x in lists if x[0] < _END]
        return found

    def overlap(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """The shares of the item's question and answer whose word runs stand in the passage."""
        return tuple(
            float(np.isin(runs, run_hashes(words, size)).mean()) if size else 1.0 for runs, size in (self.questions[item], self.answers[item])
        )


def _leaks(index: ItemIndex, words: np.ndarray, bounds: np.ndarray, threshold: float, least_overlap: float) -> dict[tuple[int, int], tuple[float, float]]:
    """Overlaps of the items found, by row and item. Passages are twice the longest item and start at every such length."""
    found: dict[tuple[int, int], tuple[float, float]] = {}
    term = index.find_terms(words)
    known = np.flatnonzero(term >= 0)
    row = np.searchsorted(bounds, known, "right") - 1
    half = (known - bounds[row]) // index.longest
    wide = int(half.max(initial=0)) + 2
    keys = []
    for shift in (0, 1):
        own = half >= shift
        keys.append(((row * wide + half - shift)[own] * len(index.terms)) + term[known][own])
    keys = distinct(np.concatenate(keys))
    if not len(keys):
        return found
    passage = keys // len(index.terms)
    begins = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
    ends = np.append(begins[1:], len(keys))
    for k in np.searchsorted(passage[begins], index.promising(passage, keys % len(index.terms), threshold)):
        r, h = divmod(int(passage[begins[k]]), wide)
        own = None
        for item in index.retrieve(keys[begins[k] : ends[k]] % len(index.terms), threshold):
            if own is None:
                own = words[bounds[r] + h * index.longest : min(bounds[r + 1], bounds[r] + (h + 2) * index.longest)]
            question, answer = index.overlap(item, own)
            if min(question, answer) >= least_overlap:
                found[r, item] = max(found.get((r, item), (0.0, 0.0)), (question, answer))
    return found


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    threshold: float = 0.6,
    least_overlap: float = 0.5,
    items_per_index: int = 20_000,
) -> DataFrame:
    """Pairs of a document and a benchmark item whose question and answer both stand in one of its passages.

    Every passage of every document is a query. It retrieves the items whose BM25 score is at least
    `threshold` of the score that the item has with itself; of each, `least_overlap` of the question's
    and of the answer's runs of five words must stand in the passage. Case and punctuation of ASCII
    don't count. Returns the document's id, `item_id`, `question_overlap` and `answer_overlap`.

    Indexes go to the executors with at most `items_per_index` items each; a larger benchmark is
    dealt over several, which share the statistics of all items, so its size changes no result. Null and empty texts hold nothing; null ids are
    left out, as are items without words.
    """
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text")).where(
        "item is not null and text rlike '[\\\\p{L}\\\\p{N}]'"
    )
    items = items.dropDuplicates(["item", "text"])
    statistics = benchmark_statistics(items)
    parts = -(-statistics.items // items_per_index)
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).where("doc is not null")
    context = docs.sparkSession.sparkContext

    def searched(part: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).orderBy("item", "text")
        index = context.broadcast(ItemIndex(own.toArrow(), statistics))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, offsets in text_blocks(batch, "text"):
                    found = _leaks(index.value, *plain_words(data, offsets), threshold, least_overlap)
                    ids = rows.column("doc").to_numpy()
                    yield pa.record_batch(
                        {
                            "doc": pa.array([ids[r] for r, _ in found], pa.int64()),
                            "item": pa.array([index.value.items[i] for _, i in found], pa.int64()),
                            "question_overlap": pa.array([q for q, _ in found.values()], pa.float64()),
                            "answer_overlap": pa.array([a for _, a in found.values()], pa.float64()),
                        }
                    )

        return texts.mapInArrow(search, "doc long, item long, question_overlap double, answer_overlap double")

    empty = texts.limit(0).selectExpr("doc", "doc as item", "0d as question_overlap", "0d as answer_overlap")
    return (
        reduce(DataFrame.union, map(searched, range(parts)), empty)
        .groupBy(F.col("doc").alias(id_column), F.col("item").alias("item_id"))
        .agg(F.max("question_overlap").alias("question_overlap"), F.max("answer_overlap").alias("answer_overlap"))
    )


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
