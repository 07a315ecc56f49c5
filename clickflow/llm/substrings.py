"""Removal of passages that other documents already hold, found by level-wise doubling of word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.blocks import BLOCK, answer, ask, in_blocks
from clickflow.llm.words import run_hashes, runs_within_rows, text_blocks, word_hashes, word_spans

_NO_ID = np.iinfo(np.int64).max


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _windows(table: pa.Table, id_column: str, text_column: str, window: int):
    """Per slice of a block: its rows, bytes, words, and of each window the hash, half-window key, row and validity."""
    half = (window + 1) // 2
    for batch in table.combine_chunks().to_batches():
        for rows, data, offsets in text_blocks(batch, text_column):
            starts, ends, row_words = word_spans(data, offsets)
            words = word_hashes(data, starts, ends)
            ids = rows.column(id_column).cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            inside = runs_within_rows(row_words, window)
            halves = _sliding_minimum(run_hashes(words, half), window - half + 1)[: len(inside)]
            owner = np.repeat(ids, np.diff(row_words))[: len(inside)]
            yield rows, data, offsets, starts, row_words, run_hashes(words, window), halves, owner, inside & (owner != _NO_ID)


def _first_and_last(keys: list[np.ndarray], owners: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key with the smallest and largest document that has it."""
    if not sum(map(len, keys)):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    key, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(key)
    key, owner = key[order], owner[order]
    begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    return key[begins], np.minimum.reduceat(owner, begins), np.maximum.reduceat(owner, begins)


def _found(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in the sorted array, and where."""
    if not len(among):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return among[at] == keys, at


def _sorted_answers(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = answers.column("key").to_numpy().view(np.uint64)
    return keys, np.argsort(keys)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13) -> DataFrame:
    """Cuts every word covered by a window of `window` words that also starts in a document with a smaller id.

    Words are runs of characters other than the space and the ASCII controls 9 to 13. Windows are
    judged on the input, not on what is left. All other columns stay; `n_words` and `n_removed` are
    added (or replaced) and give the words before, and of them those removed.

    The search goes level by level. Each full window is first represented by the least-hashed run
    of half its length inside it; only windows whose run occurs in two documents are extended to the
    full length and compared as such. Windows are compared by 64-bit hashes.

    Null texts stay null and have no words. Documents without an id are kept whole and are no source
    for others. Rows with the same id are one document: they don't cut each other.
    """
    blocks = in_blocks(docs, id_column)
    by_key = Window.partitionBy("key")

    def ask_halves(table: pa.Table) -> pa.Table:
        keys, owners = [], []
        for *_, halves, owner, valid in _windows(table, id_column, text_column, window):
            keys.append(halves[valid])
            owners.append(owner[valid])
        key, first, last = _first_and_last(keys, owners)
        block = table.column(BLOCK)[0].as_py()
        return pa.table({"key": key.view(np.int64), "asker": np.where(first < last, -1 - block, block).astype(np.int32)})

    halves_asked = ask(blocks, ask_halves, "key long, asker int")
    repeated_halves = (
        halves_asked.withColumn("askers", F.count("*").over(by_key))
        .where("askers > 1 or asker < 0")
        .select("key", F.when(F.col("asker") < 0, -1 - F.col("asker")).otherwise(F.col("asker")).alias(BLOCK))
    )

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, owners = [], []
        repeated = np.sort(answers.column("key").to_numpy().view(np.uint64))
        if len(repeated):
            for *_, full, halves, owner, valid in _windows(table, id_column, text_column, window):
                candidates = np.flatnonzero(valid)
                candidates = candidates[_found(halves[candidates], repeated)[0]]
                keys.append(full[candidates])
                owners.append(owner[candidates])
        key, first, last = _first_and_last(keys, owners)
        block = table.column(BLOCK)[0].as_py() if len(table) else 0
        return pa.table({"key": key.view(np.int64), BLOCK: np.full(len(key), block, np.int32), "first": first, "last": last})

    windows_asked = answer(blocks, repeated_halves, ask_windows, f"key long, {BLOCK} int, first long, last long")
    repeated_windows = windows_asked.withColumn("first", F.min("first").over(by_key)).where("first < last").drop("last")

    schema = T.StructType([f for f in docs.schema if f.name not in ("n_words", "n_removed")]).add("n_words", "long").add("n_removed", "long")

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, order = _sorted_answers(answers)
        keys, sources = keys[order], answers.column("first").to_numpy()[order]
        texts, words, removed = [], [], []
        for rows, data, offsets, starts, row_words, full, _, owner, valid in _windows(table, id_column, text_column, window):
            found, at = _found(full[: len(valid)], keys)
            hits = np.flatnonzero(valid & found)
            hits = hits[sources[at[hits]] < owner[hits]]
            edges = np.zeros(len(starts) + 1, np.int64)
            np.add.at(edges, hits, 1)
            np.add.at(edges, hits + window, -1)
            gone = np.cumsum(edges[:-1]) > 0
            words.append(np.diff(row_words))
            removed.append(np.diff(np.concatenate(([0], np.cumsum(gone)))[row_words]))
            text = rows.column(text_column)
            if len(hits):
                text = _without_words(text, data, offsets, starts, row_words, gone)
            texts.append(text)
        columns = {f.name: table.column(f.name) for f in schema if f.name in table.column_names}
        columns[text_column] = pa.chunked_array(texts, table.schema.field(text_column).type)
        columns["n_words"] = np.concatenate([np.empty(0, np.int64), *words])
        columns["n_removed"] = np.concatenate([np.empty(0, np.int64), *removed])
        return pa.table({f.name: columns[f.name] for f in schema})

    return answer(blocks, repeated_windows, cut, schema)


def _without_words(text: pa.Array, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, row_words: np.ndarray, gone: np.ndarray) -> pa.Array:
    """The texts without the marked words and the white space after them."""
    until = np.append(starts[1:], len(data))
    filled = row_words[1:] > row_words[:-1]
    until[row_words[1:][filled] - 1] = offsets[1:][filled]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[gone]] += 1
    np.subtract.at(edges, until[gone], 1)
    kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
    places = np.concatenate(([0], np.cumsum(kept)))[offsets]
    cut = pa.Array.from_buffers(pa.large_string(), len(text), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data[kept])])
    return pa.compute.if_else(text.is_valid(), cut, None).cast(text.type)


def document_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """For each document its words, those removed as repeats of earlier documents, and a digest of the words kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
