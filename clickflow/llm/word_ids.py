"""Byte-level BPE ids of whole texts: the corpus's distinct words are encoded once and their ids dealt back.

Texts are cut into words where they lie, a few megabytes of documents at a time. Such a block keeps, for
every position, only the number of the word that stands there, and sends each of its distinct words once,
dealt into parts by hash. Equal words of all blocks meet in their part, are encoded once, and their ids
return to the blocks, which lay them out by position. No text is shuffled, and a word that every document
holds is sent once for each block.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.blocks import BLOCK, answer, ask, block_number
from clickflow.llm.words import bundles, laid_out, word_hashes

#: Where texts are cut into words, each of which is encoded by itself.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 12 << 20
#: Ids decoded at once, or those of one longer text.
_DECODED_IDS = 1 << 20
#: Into how many parts the distinct words are dealt at most; a block sends a row to each of them.
MOST_PARTS = 4096
_PLANES = np.dtype("<u4").itemsize


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a line holds a token in base64 and its id), read by the Spark driver."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, file)}


def _packed_positions(numbers: array) -> bytes:
    """Word numbers as compressed bytes: all lowest bytes first, then the next ones, which are mostly zero."""
    planes = np.frombuffer(numbers, np.uint32).astype("<u4").view(np.uint8).reshape(-1, _PLANES).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _positions(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(_PLANES, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _stored(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _read(stored: bytes) -> pa.Table:
    return pa.ipc.open_stream(stored).read_all()


def _blocks(docs: DataFrame, text_column: str, block_bytes: int) -> DataFrame:
    """A row for each block: its documents without their texts, their word counts, all positions, and the distinct words."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = regex.compile(WORD_PATTERN).finditer
        first = TaskContext.get().partitionId() << 32
        for ordinal, rows in enumerate(bundles(batches, text_column, block_bytes)):
            numbers: defaultdict[str, int] = defaultdict(count().__next__)
            positions, upto = array("I"), []
            for text in rows.column(text_column):
                positions.extend(map(numbers.__getitem__, map(regex.Match.group, words_of(text.as_py() or ""))))
                upto.append(len(positions))
            documents = rows.drop_columns([text_column]).append_column("upto__", pa.array(upto, pa.int64()))
            words = pa.table({"word": pa.array(numbers, pa.string())})
            yield pa.RecordBatch.from_pydict(
                {BLOCK: pa.array([first + ordinal], pa.int64()), "documents": [_stored(documents)], "positions": [_packed_positions(positions)], "words": [_stored(words)]}
            )

    return docs.mapInArrow(packed, f"{BLOCK} long, documents binary, positions binary, words binary")


def _dealt(words: pa.StringArray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' order by part and then by letters, and each part's bounds in it. Equal words have equal parts."""
    letters = words.cast(pa.large_binary())
    offsets = np.frombuffer(letters.buffers()[1], np.int64)[letters.offset : letters.offset + len(letters) + 1]
    part = word_hashes(np.frombuffer(letters.buffers()[2] or b"", np.uint8), offsets[:-1], offsets[1:]) % np.uint64(parts)
    order = pc.sort_indices(pa.table({"part": part, "word": words}), [("part", "ascending"), ("word", "ascending")]).to_numpy()
    return order, np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))


def _encoded_words(asked: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The ids of every asked word. A part's words come to one task, which encodes each distinct one once."""
    known = asked.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=known.value, special_tokens={}).encode_ordinary
        current, ids = None, {}
        for batch in batches:
            answers = []
            for part, stored in zip(batch.column("part").to_pylist(), batch.column("words"), strict=True):
                if part != current:
                    current, ids = part, {}
                words = _read(stored.as_py())["word"].to_pylist()
                for word in words:
                    if word not in ids:
                        ids[word] = array("I", encode(word)).tobytes()
                answers.append(_stored(pa.table({"ids": pa.array([ids[word] for word in words], pa.binary())})))
            yield pa.RecordBatch.from_arrays([batch.column(BLOCK), batch.column("part"), pa.array(answers, pa.binary())], [BLOCK, "part", "ids"])

    return asked.repartition("part").sortWithinPartitions("part").mapInArrow(encoded, f"{BLOCK} long, part int, ids binary")


def _token_table(ranks: dict[bytes, int]) -> pa.Array:
    """Every token's bytes at the place of its id."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        tokens[number] = token
    return pa.array(tokens, pa.large_binary())


def _with_bytes(whole: pa.RecordBatch, tokens: pa.Array, ids_column: str, bytes_column: str) -> Iterator[pa.RecordBatch]:
    """The rows with the bytes of their ids, about a million ids at a time."""
    upto = np.concatenate(([0], np.cumsum(whole.column(ids_column).value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
    row = 0
    while row < len(whole):
        end = max(row + 1, int(np.searchsorted(upto, upto[row] + _DECODED_IDS, "right")) - 1)
        batch = whole.slice(row, end - row)
        data, offsets = laid_out(tokens, batch.column(ids_column).flatten(), upto[row : end + 1] - upto[row])
        texts = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], [*batch.schema.names, bytes_column])
        row = end


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text", ids_column: str = "token_ids", bytes_column: str | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents with their token ids (an array of int) in place of their texts, which `decode_ids` gives back.

    With `bytes_column`, the same tasks also decode the ids into a column of that name.
    Texts are whole and of any length, as long as one fits into a task; strings of special tokens are
    ordinary text. Null and empty texts have no ids. Repeated rows stay repeated, other columns stay as
    they are, and one named like the ids is replaced. `docs` must give the same rows in the same order
    when a lost task is run again, as stored tables do; if not, the job fails instead of mixing texts.
    """
    docs = docs.drop(ids_column, *([bytes_column] if bytes_column else []))
    table = docs.sparkSession.sparkContext.broadcast(_token_table(ranks)) if bytes_column else None
    parts = min(MOST_PARTS, block_number(docs, text_column, block_bytes))
    blocks = _blocks(docs, text_column, block_bytes)
    kept = T.StructType([field for field in docs.schema if field.name != text_column])

    def questions(block: pa.Table) -> pa.Table:
        words = _read(block["words"][0].as_py())["word"].combine_chunks()
        order, bounds = _dealt(words, parts)
        filled = np.flatnonzero(np.diff(bounds))
        sent = [_stored(pa.table({"word": words.take(pa.array(order[bounds[part] : bounds[part + 1]]))})) for part in filled]
        return pa.table({BLOCK: pa.array(np.full(len(sent), block[BLOCK][0].as_py())), "part": filled.astype(np.int32), "words": pa.array(sent, pa.binary())})

    def use(block: pa.Table, answers: pa.Table) -> pa.Table:
        documents, positions = _read(block["documents"][0].as_py()), _positions(block["positions"][0].as_py())
        order, _ = _dealt(_read(block["words"][0].as_py())["word"].combine_chunks(), parts)
        ids = pa.chunked_array([_read(part.as_py())["ids"].combine_chunks() for part in answers.sort_by("part")["ids"]], pa.binary())
        if len(ids) != len(order):
            raise RuntimeError("the documents changed while they were encoded: store them as a table first")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        bounds = np.concatenate(([0], documents["upto__"].to_numpy()))
        data, offsets = laid_out(ids, place[positions], bounds)
        lists = pa.ListArray.from_arrays(pa.array((offsets // 4).astype(np.int32)), pa.array(data.view(np.int32)))
        encoded = documents.drop_columns(["upto__"]).append_column(ids_column, lists)
        if table is None:
            return encoded
        batches = encoded.combine_chunks().to_batches()
        return pa.Table.from_batches([part for batch in batches for part in _with_bytes(batch, table.value, ids_column, bytes_column)])

    asked = ask(blocks, questions, f"{BLOCK} long, part int, words binary")
    schema = T.StructType([*kept]).add(ids_column, T.ArrayType(T.IntegerType()))
    return answer(blocks, _encoded_words(asked, ranks), use, schema.add(bytes_column, "binary") if bytes_column else schema)


def decode_ids(frame: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """The frame with the bytes that its token ids stand for; a null list gives none, an unknown id fails the job.

    The table of token bytes has one row for each entry of the vocabulary, so every task holds it whole.
    """
    table = frame.sparkSession.sparkContext.broadcast(_token_table(ranks))
    frame = frame.drop(bytes_column)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _with_bytes(batch, table.value, ids_column, bytes_column)

    return frame.mapInArrow(decoded, T.StructType([*frame.schema]).add(bytes_column, "binary"))


def document_word_ids(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the bytes that they decode to."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, ranks, bytes_column="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
