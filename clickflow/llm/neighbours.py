"""Near-equal vectors by p-stable hashing: quantised random projections in several tables, then exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import components, saved
from clickflow.llm.words import mix

_CHUNK = 512
# Steps between 0 and 1 of a component in a vector's code.
_STEPS = 32767


def _unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, computed so that no finite row overflows."""
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)


def _cells(codes: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """The 32-bit numbers of each row's cells in all tables.

    Codes and directions are whole numbers, so their sums are exact and a row's cells are the same in every task.
    """
    draw = np.random.default_rng(20)
    directions = np.rint(draw.standard_normal((codes.shape[1], tables * projections)) * 1024)
    shifts = draw.uniform(0, width, tables * projections)
    pieces = np.floor((codes @ directions / (_STEPS * 1024) + shifts) / width).astype(np.int64).astype(np.uint64).reshape(-1, tables, projections)
    cells = np.zeros((len(codes), tables), np.uint64)
    for p in range(projections):
        cells = mix(cells * np.uint64(31) + pieces[:, :, p] + np.uint64(1))
    return (cells >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _by_size(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, those with vectors of one size at a time."""
    sizes = batch.column(column).value_lengths()
    for size in sizes.unique():
        yield batch.filter(pc.equal(sizes, size))


def _coded(batches: Iterator[pa.RecordBatch], tables: int, projections: int, width: float) -> Iterator[pa.RecordBatch]:
    """Each vector's `code`, its components at length 1 in 16 bits each, and its `cells`."""
    for whole in batches:
        for batch in _by_size(whole, "vector"):
            codes = np.rint(_unit(_matrix(batch.column("vector"))) * _STEPS)
            cells = _cells(codes, tables, projections, width)
            yield pa.record_batch(
                {
                    "node": batch.column("node"), "copies": batch.column("copies"), "size": pa.array(np.full(len(batch), codes.shape[1], np.int32)),
                    "code": pa.array([row.tobytes() for row in codes.astype("<i2")], pa.binary()),
                    "cells": pa.ListArray.from_arrays(np.arange(0, cells.size + 1, tables, dtype=np.int32), cells.ravel()),
                }
            )


def _smallest_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `size` members the first one that links lead to."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
        root = root[root]
        if (root == before).all():
            return root


def _compared(table: pa.Table, similarity: float, tables: int, projections: int, width: float) -> pa.Table:
    """Link counts, and enough links to connect what is linked, of all cells in the table.

    A pair counts only in the first hash table whose cell it shares, so no pair counts twice. Pairs
    that rounding may have moved across the limit are returned as not `sure`, without a count.
    """
    nodes, copies, cell, part = (table.column(c).to_numpy() for c in ("node", "copies", "cell", "part"))
    place, one, two = (table.column(c)[0].as_py() for c in ("place", "one", "two"))
    codes = np.frombuffer(b"".join(table.column("code").to_pylist()), "<i2").reshape(len(table), -1).astype(np.float64)
    cells = _cells(codes, tables, projections, width)[:, :place]
    unit = codes / _STEPS
    # Each component is off by half a step at most, which moves a cosine by less than this.
    margin = 1.01 * np.sqrt(codes.shape[1]) / _STEPS
    order = np.lexsort((nodes, cell))
    found = np.zeros(len(nodes), np.int64)
    lefts, rights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    open_lefts, open_rights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for own in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
        others = own[part[own] == two]
        own = own[part[own] == one]
        for begin in range(0, len(own), _CHUNK):
            some = own[begin : begin + _CHUNK]
            cosine = unit[some] @ unit[others].T
            close = cosine >= similarity - margin
            if one == two:
                close &= nodes[some][:, None] < nodes[others][None, :]
            a, b = np.nonzero(close)
            sure = cosine[a, b] >= similarity + margin
            a, b = some[a], others[b]
            first = (cells[a] != cells[b]).all(1)
            open_lefts.append(a[first & ~sure])
            open_rights.append(b[first & ~sure])
            a, b = a[first & sure], b[first & sure]
            np.add.at(found, a, copies[b])
            np.add.at(found, b, copies[a])
            root = _smallest_linked(len(nodes), a, b) if len(a) > len(nodes) else None
            lefts.append(a if root is None else np.flatnonzero(root != np.arange(len(nodes))))
            rights.append(b if root is None else root[lefts[-1]])
    root = _smallest_linked(len(nodes), np.concatenate(lefts), np.concatenate(rights))
    hit = np.flatnonzero(found)
    left, right = np.concatenate(open_lefts), np.concatenate(open_rights)
    return pa.table(
        {
            "node": np.concatenate([nodes[hit], nodes[left]]),
            "links": np.concatenate([found[hit], np.zeros(len(left), np.int64)]),
            "other": np.concatenate([nodes[root[hit]], nodes[right]]),
            "sure": np.arange(len(hit) + len(left)) < len(hit),
        }
    )


def _measured(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose vectors, in double precision, are as similar as asked."""
    for whole in batches:
        for batch in _by_size(whole, "vector"):
            one, two = (_unit(_matrix(batch.column(c))) for c in ("vector", "other_vector"))
            close = pa.array((one * two).sum(1) >= similarity)
            yield batch.select(["node", "copies", "other", "other_copies"]).filter(close)


def near_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    similarity: float = 0.9,
    tables: int = 24,
    projections: int = 6,
    width: float = 1.5,
    slice_rows: int = 2000,
) -> DataFrame:
    """One row per id: `n_links` (other vectors with a cosine of at least `similarity`), `component_id`, `kept`.

    Vectors scaled to length 1 fall, in each of the `tables`, into a cell of `projections` random
    directions cut into pieces of `width`. Vectors that share a cell in any table are compared by codes
    of 16 bits a component; a pair too near the limit for these is compared in double precision. With the defaults, two vectors with a cosine of 0.9 share a cell with a chance of
    over 0.99; each further projection leaves 0.4 of the unrelated vectors in a cell and asks for 1.3
    times the tables. Equal vectors are compared once and count as often as they occur. Cells of more
    than `slice_rows` vectors are compared by pairs of slices, in groups of their own.

    `component_id` is the smallest id that links lead to, `kept` whether it is the row's own. Vectors
    that are null, zero, or hold a null or a component that isn't finite link with nothing; vectors of
    different lengths don't link with each other. A null id gives one row without links that is kept. Rows that repeat an id are
    one vector; if their vectors differ, the least in order counts.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    sound = rows.where(
        "id is not null and exists(vector, x -> x != 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    one_each = sound.groupBy("id").agg(F.min("vector").alias("vector"))
    same = saved(one_each.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    members = one_each.join(same, "vector").select("id", "node", "copies")

    hashing = (tables, projections, width)
    coded = saved(same.mapInArrow(lambda batches: _coded(batches, *hashing), "node long, copies long, size int, code binary, cells array<int>"))
    dealt = coded.select("node", "size", F.posexplode("cells").alias("place", "cell"))
    crowded = saved(
        dealt.groupBy("size", "place", "cell").count().where("count > 1")
        .select("size", "place", "cell", F.ceil(F.col("count") / slice_rows).cast("int").alias("slices"))
    )
    # Only ids look for company; a code then travels to the cells where there is some.
    shared = dealt.join(crowded, ["size", "place", "cell"]).groupBy("node").agg(F.collect_list(F.struct("place", "cell", "slices")).alias("shared"))
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other_part")
    paired = (
        coded.join(shared, "node").select("node", "copies", "size", "code", F.inline("shared"))
        .withColumn("part", F.pmod(F.xxhash64("node", "cell"), "slices").cast("int"))
        .select("*", other)
        .withColumns({"one": F.least("part", "other_part"), "two": F.greatest("part", "other_part")})
        .withColumn("set", F.when(F.col("slices") > 1, F.col("cell")).otherwise(F.pmod("cell", F.lit(groups))))
        .select("size", "set", "place", "one", "two", "part", "cell", "node", "copies", "code")
    )
    compared = saved(
        paired.groupBy("size", "set", "place", "one", "two").applyInArrow(
            lambda table: _compared(table, similarity, *hashing), "node long, links long, other long, sure boolean"
        )
    )
    measured = (
        compared.where("not sure").select("node", "other").join(same, "node")
        .join(same.select(F.col("node").alias("other"), F.col("copies").alias("other_copies"), F.col("vector").alias("other_vector")), "other")
        .select("node", "copies", "vector", "other", "other_copies", "other_vector")
        .mapInArrow(lambda batches: _measured(batches, similarity), "node long, copies long, other long, other_copies long")
    )
    both_ways = F.inline(F.array(F.struct("node", F.col("other_copies").alias("links"), "other"), F.struct(F.col("other").alias("node"), F.col("copies").alias("links"), F.col("node").alias("other"))))
    links = saved(compared.where("sure").select("node", "links", "other").union(measured.select(both_ways)))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = components(links, "node", "other")
    found = (
        members.join(counted, "node", "left").join(grouped, "node", "left")
        .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return (
        rows.select("id").distinct().join(found, "id", "left")
        .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_column), F.lit(True)))
    )


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the component of every vector."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
