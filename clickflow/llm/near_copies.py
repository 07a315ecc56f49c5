"""Near copies by order MinHash over word shingles, each candidate verified by a banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import components, saved
from clickflow.llm.words import lower_ascii, mix, run_hashes, text_blocks, word_hashes, word_spans

_SEEDS = mix(np.arange(1001, 1129, dtype=np.uint64)) | np.uint64(1)
_TOP = np.uint64(np.iinfo(np.uint64).max)
_CELLS = 1 << 16
_COLUMNS = 2048


def _shingles(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of `size` words, and the rows' bounds in them; a shorter row is one run."""
    data = lower_ascii(data)
    starts, ends, row_words = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    counts = np.diff(row_words)
    runs = run_hashes(words, size)
    own = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(own)))
    at = np.repeat(row_words[:-1] - bounds[:-1], own) + np.arange(bounds[-1])
    out = np.zeros(len(at), np.uint64)
    long_rows = np.repeat(counts >= size, own)
    out[long_rows] = runs[at[long_rows]]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        out[bounds[row]] = run_hashes(words[row_words[row] : row_words[row + 1]], int(counts[row]))[0]
    return out, bounds


def _labelled(shingles: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Each shingle with how often it stood in its row before."""
    keys = mix(shingles + row.astype(np.uint64) * _SEEDS[0])
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    begins = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    places = np.arange(len(keys))
    times = np.empty(len(keys), np.uint64)
    times[order] = places - np.maximum.accumulate(np.where(begins, places, 0))
    return mix(shingles + times * _SEEDS[1])


def _sketches(batches: Iterator[pa.RecordBatch], id_column: str, text_column: str, size: int, sketches: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_blocks(batch, text_column):
            shingles, bounds = _shingles(rows, data, offsets, size)
            filled = np.flatnonzero(np.diff(bounds))
            begins, counts = bounds[:-1][filled], np.diff(bounds)[filled]
            if not len(filled):
                continue
            row = np.repeat(np.arange(len(filled)), counts)
            labels = _labelled(shingles, row)
            keys = np.empty((len(filled), sketches), np.uint64)
            least = np.empty((len(filled), sketches), np.uint16)
            for j in range(sketches):
                drawn = (labels ^ _SEEDS[2 * j + 2]) * _SEEDS[2 * j + 3]
                low = np.minimum.reduceat(drawn, begins)
                first = np.flatnonzero(drawn == low[row])
                drawn[first] = _TOP
                second = np.flatnonzero(drawn == np.minimum.reduceat(drawn, begins)[row])
                second = second[np.searchsorted(row[second], np.arange(len(filled)))]
                early, late = np.minimum(first, second), np.maximum(first, second)
                keys[:, j] = mix(labels[early] * _SEEDS[1] + labels[late] + np.uint64(j))
                least[:, j] = low >> np.uint64(48)
            place = (np.arange(len(labels)) - begins[row]).astype(np.uint64)
            content = [np.add.reduceat(mix(shingles * _SEEDS[k] + place), begins) for k in (2, 3)]
            yield pa.record_batch(
                {
                    "doc": rows.column(id_column).take(pa.array(filled)).cast(pa.int64()),
                    "content": pa.array(list(np.stack(content, 1).view(np.int64).copy().view("V16")[:, 0].tolist()), pa.binary()),
                    "least": pa.array([x.tobytes() for x in least], pa.binary()),
                    "keys": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, sketches, dtype=np.int32), keys.view(np.int64).ravel()),
                }
            )


def _codes(batches: Iterator[pa.RecordBatch], id_column: str, text_column: str, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_blocks(batch, text_column):
            shingles, bounds = _shingles(rows, data, offsets, size)
            codes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(2)
            row = np.repeat(np.arange(len(rows)), np.diff(bounds))
            labels = (_labelled(codes.astype(np.uint64), row) >> np.uint64(32)).astype(np.uint32) if len(codes) else codes
            yield pa.record_batch(
                {
                    "doc": rows.column(id_column).cast(pa.int64()),
                    "codes": pa.array([codes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    "labels": pa.array([labels[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                }
            )


def aligned(lefts: list[np.ndarray], rights: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each pair of sequences the most entries that match in order, inside the band that `similarity` allows.

    Sequences of a and b entries with m matches are similar by m / (a + b - m). A pair that reaches
    the similarity leaves at most (1 - similarity) / similarity * m entries over, so its alignment
    never strays further than that from the diagonal.
    """
    most = max(map(len, lefts))
    band = int(np.ceil((1 - similarity) / similarity * max(min(len(a), len(b)) for a, b in zip(lefts, rights, strict=True)))) + 1
    left = np.zeros((len(lefts), most), np.uint32)
    right = np.ones((len(lefts), max(most, max(map(len, rights))) + 2 * band + 1), np.uint32)
    for k, (a, b) in enumerate(zip(lefts, rights, strict=True)):
        left[k, : len(a)] = a
        right[k, band : band + len(b)] = b
    found = np.zeros((len(lefts), 2 * band + 2), np.int32)
    for i in range(most):
        equal = left[:, i, None] == right[:, i : i + 2 * band + 1]
        step = np.maximum(found[:, :-1] + equal, found[:, 1:])
        np.maximum.accumulate(step, axis=1, out=found[:, :-1])
    return found.max(1)


def _verified(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lefts, rights = ([np.frombuffer(x, np.uint32) for x in batch.column(c).to_pylist()] for c in ("codes_a", "codes_b"))
        sizes = np.array([(len(a), len(b)) for a, b in zip(lefts, rights, strict=True)]).reshape(-1, 2)
        order = np.flatnonzero(sizes.min(1) >= similarity * sizes.max(1))
        order = order[np.argsort(sizes[order].max(1), kind="stable")]
        linked = np.zeros(len(lefts), bool)
        done = 0
        while done < len(order):
            upto = done + 1
            while upto < len(order) and (upto + 1 - done) * sizes[order[upto]].max() < _CELLS:
                upto += 1
            own = order[done:upto]
            matches = aligned([lefts[k] for k in own], [rights[k] for k in own], similarity)
            linked[own] = matches >= similarity * (sizes[own].sum(1) - matches)
            done = upto
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _in_common(lefts: list[np.ndarray], rights: list[np.ndarray]) -> np.ndarray:
    """How many labels each left and each right sequence have in common."""
    sizes = np.array([len(x) for x in (*lefts, *rights)])
    _, column, times = np.unique(np.concatenate([*lefts, *rights]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)[times[column] > 1]
    column = (np.cumsum(times > 1) - 1)[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(lefts), len(rights)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        some = slice(*np.searchsorted(column, (begin, begin + _COLUMNS)))
        holds = np.zeros((len(sizes), min(_COLUMNS, int(column[-1]) + 1 - begin)), np.float32)
        holds[row[some], column[some] - begin] = 1
        common += holds[: len(lefts)] @ holds[len(lefts) :].T
    return common


def _apart(table: pa.Table, similarity: float) -> pa.Table:
    """Pairs of texts with a common key, but of different classes, that share enough shingles in any order to be near copies."""
    doc, own_class, key, part = (table.column(c).to_numpy() for c in ("doc", "class", "key", "part"))
    one, two = (table.column(c)[0].as_py() for c in ("one", "two"))
    labels = [np.frombuffer(x, np.uint32) for x in table.column("labels").to_pylist()]
    sizes = np.array([len(x) for x in labels])
    order = np.argsort(key, kind="stable")
    found = [np.empty((0, 2), np.int64)]
    for own in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
        lefts, rights = own[part[own] == one], own[part[own] == two]
        apart = own_class[lefts][:, None] != own_class[rights][None, :]
        if apart.any():
            common = _in_common([labels[k] for k in lefts], [labels[k] for k in rights])
            a, b = np.nonzero(apart & (common >= similarity * (sizes[lefts][:, None] + sizes[rights][None, :] - common)))
            found.append(np.stack([doc[lefts[a]], doc[rights[b]]], 1))
    pairs = np.unique(np.sort(np.concatenate(found), 1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    sketches: int = 24,
    least_yield: float = 0.001,
    slice_rows: int = 1000,
) -> DataFrame:
    """One row per document: its id, `class_id` (the smallest id of its near-copy group) and `kept` (whether it is that one).

    Similarity counts the shingles that two texts share in the same order, over all their shingles;
    words are compared without the case of A-Z. A text below five words is one shingle. Equal texts
    are joined first and count as one from then on. Each of the `sketches` keys of a text joins the two
    occurrence-labelled shingles that one hash function ranks lowest, in text order. Texts with a
    common key are compared with one text of that key's bucket: at first the one with the most common
    keys, then one drawn anew in each round, until a round links less than `least_yield` of what it
    compared. These rounds join most copies at one row per text. Then all texts of a bucket that are
    still in different classes are compared with each other, so that no copy is left out; buckets of
    more than `slice_rows` texts are compared by pairs of slices, in groups of their own.

    Documents without words are each alone. A null id gets a null class and is kept. Rows that repeat
    an id are one document.
    """
    ids = docs.select(F.col(id_column).cast("long").alias("doc"))
    texts = docs.where(F.col(id_column).isNotNull()).select(id_column, text_column)
    sketched = saved(
        texts.mapInArrow(
            lambda batches: _sketches(batches, id_column, text_column, shingle_words, sketches),
            "doc long, content binary, least binary, keys array<long>",
        )
    )
    first = sketched.groupBy("content").agg(F.min("doc").alias("first"))
    copies = sketched.select("doc", "content").join(first, "content").select("doc", "first")
    originals = sketched.join(first, "content").where("doc = first").dropDuplicates(["doc"])
    buckets = originals.select("doc", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    crowded = buckets.join(shared, "key")
    # Texts that share keys with most others stand in the middle of their group.
    members = saved(crowded.join(crowded.groupBy("doc").agg(F.sum("n").alias("company")), "doc").select("key", "doc", "company"))
    signatures = saved(originals.select("doc", "least").join(members.select("doc").distinct(), "doc", "left_semi"))
    coded = saved(
        texts.withColumnRenamed(id_column, "doc").join(signatures.select("doc"), "doc", "left_semi")
        .mapInArrow(lambda batches: _codes(batches, "doc", text_column, shingle_words), "doc long, codes binary, labels binary")
        .dropDuplicates(["doc"])
    )

    def alike(pairs: DataFrame) -> DataFrame:
        return saved(
            pairs.join(coded.select(F.col("doc").alias("a"), F.col("codes").alias("codes_a")), "a")
            .join(coded.select(F.col("doc").alias("b"), F.col("codes").alias("codes_b")), "b")
            .mapInArrow(lambda batches: _verified(batches, similarity), "a long, b long")
        )

    def joined(links: DataFrame) -> DataFrame:
        return saved(
            members.select("doc").distinct().join(components(links, "a", "b"), F.col("doc") == F.col("node"), "left")
            .select("doc", F.coalesce("component", "doc").alias("class"))
        )

    classes = members.select("doc", F.col("doc").alias("class")).distinct()
    links = None
    draw = 0
    while True:
        placed = members.join(classes, "doc")
        drawn = F.xxhash64("doc", "key", F.lit(draw))
        order = F.struct(F.col("company") if draw == 0 else drawn, drawn, "doc", "class")
        hubs = placed.groupBy("key").agg(F.max(order).alias("hub"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        pairs = (
            placed.join(hubs, "key")
            .where("class != hub.class")
            .select(F.least("doc", "hub.doc").alias("a"), F.greatest("doc", "hub.doc").alias("b"))
            .distinct()
        )
        agreeing = sum(
            (F.substring("least_a", 2 * j + 1, 2) == F.substring("least_b", 2 * j + 1, 2)).cast("int") for j in range(sketches)
        )
        pairs = saved(
            pairs.join(signatures.select(F.col("doc").alias("a"), F.col("least").alias("least_a")), "a")
            .join(signatures.select(F.col("doc").alias("b"), F.col("least").alias("least_b")), "b")
            .where(agreeing >= int(sketches * (similarity - 0.25)))
            .select("a", "b")
        )
        linked = alike(pairs)
        found = linked.count()
        if not found:
            break
        links = linked if links is None else links.union(linked)
        classes = joined(links)
        if draw and found < least_yield * pairs.count():
            break
        draw += 1
    placed = members.join(classes, "doc")
    unfinished = placed.groupBy("key").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    groups = 1 + members.count() // slice_rows
    apart = (
        placed.join(unfinished.select("key", F.ceil(F.col("n") / slice_rows).cast("int").alias("slices")), "key")
        .join(coded.select("doc", "labels"), "doc")
        .withColumn("part", F.pmod(F.xxhash64("doc", "key"), "slices").cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other_part"))
        .withColumns({"one": F.least("part", "other_part"), "two": F.greatest("part", "other_part")})
        .withColumn("set", F.when(F.col("slices") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(groups))))
        .select("set", "one", "two", "part", "key", "doc", "class", "labels")
        .groupBy("set", "one", "two").applyInArrow(lambda table: _apart(table, similarity), "a long, b long")
    )
    linked = alike(saved(apart.distinct()))
    classes = joined(linked if links is None else links.union(linked))
    of_copies = copies.join(classes.withColumnRenamed("doc", "first"), "first", "left").groupBy("doc").agg(
        F.min(F.coalesce("class", "first")).alias("class_id")
    )
    return (
        ids.join(of_copies, "doc", "left")
        .select(F.col("doc").alias(id_column), F.coalesce("class_id", "doc").alias("class_id"))
        .withColumn("kept", F.coalesce(F.col("class_id") == F.col(id_column), F.lit(True)))
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
