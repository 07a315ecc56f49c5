"""Fill-in-the-middle training texts, cut and reordered as compressed frames.

A text is stored as independent zstandard frames of a few thousand units each, with the units and code
points before every frame. Choosing where to cut needs only these counts. Two frames at most are
decompressed to cut inside them; all others move to their new place as they are. So one stored corpus
serves any number of draws of cuts, and a long text is never held as a whole.

A unit is a word with the white space before it; white space at a text's end is a unit as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.words import text_blocks, word_spans

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS_PER_FRAME = 4096
#: Of 100 texts, how many stay plain, and how many of the others start with their suffix.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 50, 80

_FRAMES = {"frames": T.ArrayType(T.BinaryType()), "units_before": T.ArrayType(T.LongType()), "chars_before": T.ArrayType(T.LongType())}


@cache
def _mark_frames() -> dict[bytes, str]:
    """Each mark by its frame."""
    return {zstandard.ZstdCompressor().compress(mark.encode()): mark for mark in (PREFIX, SUFFIX, MIDDLE)}


def _code_points(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _unit_ends(data: np.ndarray) -> np.ndarray:
    """Where each unit of a text ends."""
    _, ends, _ = word_spans(data, np.array([0, len(data)]))
    trailing = len(data) and (not len(ends) or ends[-1] < len(data))
    return np.append(ends, len(data)) if trailing else ends


def frame_texts(docs: DataFrame, text_column: str = "text", units_per_frame: int = UNITS_PER_FRAME) -> DataFrame:
    """The documents with their texts as frames, to be stored and cut later by `fill_in_middle`.

    In place of the text come `n` (its units), `marked` (whether it holds a mark, so that it must stay
    plain), `frames`, and for each frame `units_before` and `chars_before`. Null and empty texts have no
    frames. Columns of these names are replaced.
    """
    marked = F.coalesce(F.col(text_column).rlike("|".join((PREFIX, SUFFIX, MIDDLE))), F.lit(False))
    docs = docs.drop(*({"n", "marked", *_FRAMES} - {text_column})).withColumn("marked__", marked)
    kept = [field for field in docs.schema if field.name not in (text_column, "marked__")]
    schema = T.StructType([*kept]).add("marked", "boolean").add("n", "long")
    for name, kind in _FRAMES.items():
        schema.add(name, kind)

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text_column):
                columns: dict[str, list] = {"n": [], **{name: [] for name in _FRAMES}}
                for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    text = data[begin:end]
                    units = _unit_ends(text)
                    cuts = [0, *units[units_per_frame - 1 : -1 : units_per_frame].tolist(), *units[-1:].tolist()]
                    parts = [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
                    columns["n"].append(len(units))
                    columns["frames"].append([compress(part.tobytes()) for part in parts])
                    columns["units_before"].append([k * units_per_frame for k in range(len(parts))])
                    columns["chars_before"].append(np.cumsum([0, *map(_code_points, parts[:-1])]).tolist() if parts else [])
                added = [pa.array(columns[f.name], pa.list_(pa.binary() if f.name == "frames" else pa.int64()) if f.name in _FRAMES else pa.int64()) for f in schema[-4:]]
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in kept), rows.column("marked__"), *added], schema.names)

    return docs.mapInArrow(framed, schema)


def _draws(id_column: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 for each document, which depend on nothing but its id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


class _Frames:
    """A text's frames, cut at a unit into those before and those after."""

    def __init__(self, frames: list[bytes], units_before: list[int], chars_before: list[int]):
        self.frames, self.units_before, self.chars_before = frames, units_before, chars_before

    def split(self, unit: int) -> tuple[_Frames, _Frames, int]:
        """The frames before the unit and from it on, and the code points before it in the whole text."""
        k = int(np.searchsorted(self.units_before, unit, "right")) - 1
        if k < 0:
            return self, _Frames([], [], []), 0
        data = np.frombuffer(zstandard.ZstdDecompressor().decompress(self.frames[k]), np.uint8)
        inside = unit - self.units_before[k]
        at = int(_unit_ends(data)[inside - 1]) if inside else 0
        chars = self.chars_before[k] + _code_points(data[:at])
        left, right = ([zstandard.ZstdCompressor().compress(part.tobytes())] if len(part) else [] for part in (data[:at], data[at:]))
        before = _Frames(self.frames[:k] + left, self.units_before[: k + len(left)], self.chars_before[: k + len(left)])
        after = _Frames(right + self.frames[k + 1 :], ([unit] if right else []) + self.units_before[k + 1 :], ([chars] if right else []) + self.chars_before[k + 1 :])
        return before, after, chars


def fill_in_middle(framed: DataFrame, id_column: str = "doc_id", seed: int = 42, plain_share: int = PLAIN_SHARE, suffix_first_share: int = SUFFIX_FIRST_SHARE) -> DataFrame:
    """Texts framed by `frame_texts`, with a middle moved to the end in a share of them.

    Returns all columns but the frames' own, and `form` (plain, psm: prefix, suffix, middle; spm: suffix,
    prefix, middle), `prefix_chars`, `middle_chars` (code points; null if plain) and `output`, the
    training text as an array of frames, each mark in a frame of its own. Empty and marked texts stay
    plain. Rows with equal ids are cut by the same draws; a null id counts as an empty one.
    """
    one, two, kind, order = _draws(id_column, seed)
    places = F.col("n") + 1
    form = (
        F.when((F.col("n") == 0) | F.col("marked") | (kind % 100 >= plain_share), "plain")
        .when(order % 100 < suffix_first_share, "spm")
        .otherwise("psm")
    )
    own = ["form", "prefix_chars", "middle_chars", "output"]
    drawn = framed.drop(*own).withColumns({"form": form, "first__": F.least(one % places, two % places), "second__": F.greatest(one % places, two % places)})
    kept = [field for field in drawn.schema if field.name not in (*_FRAMES, "first__", "second__")]
    schema = T.StructType([*kept]).add("prefix_chars", "long").add("middle_chars", "long").add("output", T.ArrayType(T.BinaryType()))

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix_mark, suffix_mark, middle_mark = ([frame] for frame in _mark_frames())
        for batch in batches:
            outputs, prefixes, middles = [], [], []
            rows = (batch.column(name).to_pylist() for name in ("form", "first__", "second__", *_FRAMES))
            for form, first, second, *frames in zip(*rows, strict=True):
                if form == "plain":
                    outputs.append(frames[0])
                    prefixes.append(None)
                    middles.append(None)
                    continue
                head, suffix, upto_second = _Frames(*frames).split(second)
                prefix, middle, upto_first = head.split(first)
                before, after = prefix_mark + prefix.frames, suffix_mark + suffix.frames
                outputs.append((after + before if form == "spm" else before + after) + middle_mark + middle.frames)
                prefixes.append(upto_first)
                middles.append(upto_second - upto_first)
            added = [pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()), pa.array(outputs, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *added], schema.names)

    return drawn.mapInArrow(moved, schema)


def _restored_order(parts: list[bytes], form: str) -> list[bytes]:
    """The frames of the original text, found between the marks of an output."""
    if form == "plain":
        return parts
    marks = _mark_frames()
    found: dict[str, list[bytes]] = {}
    for part in parts:
        if part in marks:
            own = found[marks[part]] = []
        else:
            own.append(part)
    return found[PREFIX] + found[MIDDLE] + found[SUFFIX]


def _digest(frames: list[bytes]) -> str:
    digest, decompress = hashlib.sha256(), zstandard.ZstdDecompressor().decompress
    for frame in frames:
        digest.update(decompress(frame))
    return digest.hexdigest()


def output_digests(moved: DataFrame) -> DataFrame:
    """What `fill_in_middle` returns, with SHA-256 digests of the output and of the text restored from it instead of the frames."""
    kept = [field for field in moved.schema if field.name not in ("output", "output_sha256", "restored_sha256")]
    schema = T.StructType([*kept]).add("output_sha256", "string").add("restored_sha256", "string")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = batch.column("output").to_pylist(), batch.column("form").to_pylist()
            written = pa.array([_digest(frames) for frames in outputs], pa.string())
            restored = pa.array([_digest(_restored_order(frames, form)) for frames, form in zip(outputs, forms, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), written, restored], schema.names)

    return moved.mapInArrow(digested, schema)


def output_texts(moved: DataFrame, text_column: str = "text") -> DataFrame:
    """What `fill_in_middle` returns, with the training text as a string instead of its frames."""
    kept = [field for field in moved.schema if field.name not in ("output", text_column)]
    schema = T.StructType([*kept]).add(text_column, "string")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            texts = [b"".join(map(decompress, frames)).decode() for frames in batch.column("output").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())], schema.names)

    return moved.mapInArrow(joined, schema)


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of its output and of the restored text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return output_digests(fill_in_middle(frame_texts(docs))).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
