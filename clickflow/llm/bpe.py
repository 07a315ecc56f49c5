"""Byte-pair encoding and decoding of whole texts, cut where no vocabulary token can reach across."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models

from clickflow.llm.words import laid_out, text_blocks, word_hashes, word_spans

#: Words, fragments and bytes of results that are kept for texts to come.
_REMEMBERED, _REMEMBERED_BYTES = 300_000, 16 << 20
#: Text encoded at once.
_ENCODED_BYTES = 2 << 20
#: Below the first combining mark a text is in composed form, so that lower case is all there is to normalise.
_MARKS = "\u0300"


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes words with a vocabulary that marks word ends, as the `tokenizers` library does.

    A token can only arise across two neighbouring bytes if some vocabulary token holds that pair. All
    other pairs are certain cuts; the fragments between them are encoded one by one and remembered.
    """

    def __init__(self, vocabulary: str):
        """Takes the JSON text of a `tokenizers` file without a decoder, so that decoding joins tokens by spaces."""
        whole = json.loads(vocabulary)
        if whole.get("decoder"):
            raise ValueError("vocabularies with a decoder are not supported")
        model = whole["model"]
        self._suffix = model["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._last = models.BPE(model["vocab"], merges, end_of_word_suffix=self._suffix)
        self._inner = models.BPE(model["vocab"], merges)
        tokenizer = Tokenizer.from_str(vocabulary)
        self._normalize = tokenizer.normalizer.normalize_str
        self._pieces = regex.compile(whole["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")").split
        letters = _byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self._letters = np.array(letters)
        joined = np.zeros((256, 256), bool)
        self._written: dict[int, bytes] = {i: f" {text}".encode() for text, i in (model["vocab"] | self._special).items()}
        for token in model["vocab"].keys() - self._special.keys():
            codes = [byte_of[c] for c in token.removesuffix(self._suffix)]
            joined[codes[:-1], codes[1:]] = True
        self._joined = joined
        self._fragments: dict[str, list[int]] = {}
        self._words: dict[int, tuple[bytes, bytes]] = {}
        self._held = 0

    def _split(self, word: str) -> list[str | int]:
        """The pieces that the vocabulary's rules make of a word; a special token is its number."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        out: list[str | int] = []
        for part in self._split_special(word) if "<|" in word else [word]:
            if part in self._special:
                out.append(self._special[part])
            else:
                plain = part and max(part) < _MARKS
                out += self._pieces(part.lower() if plain else self._normalize(part))
        return out

    def _encode(self, words: list[str]) -> list[list[int]]:
        out: list[list[int]] = [[] for _ in words]
        owners, pieces = [], []
        for k, word in enumerate(words):
            for piece in self._split(word):
                owners.append(k)
                pieces.append(piece)
        texts = [b"\0" if isinstance(p, int) else p.encode() for p in pieces]
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~self._joined[data[:-1], data[1:]]
        cut[ends] = True
        bounds = np.flatnonzero(cut)
        letters = "".join(self._letters[data])
        piece = np.searchsorted(ends, bounds[:-1], "right").tolist()
        final = np.isin(bounds[1:], ends).tolist()
        bounds = bounds.tolist()
        known = self._fragments
        special = {k for k, p in enumerate(pieces) if isinstance(p, int)}
        for begin, end, last, number in zip(bounds, bounds[1:], final, piece, strict=False):
            key = letters[begin:end] + self._suffix if last else letters[begin:end]
            if number in special:
                out[owners[number]].append(pieces[number])
                continue
            ids = known.get(key)
            if ids is None:
                model = self._last if last else self._inner
                ids = known[key] = [t.id for t in model.tokenize(letters[begin:end])]
            out[owners[number]] += ids
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all ids with each row's bounds in them, and all decoded bytes with each row's bounds in those."""
        starts, ends, row_words = word_spans(data, offsets)
        hashes, first, place = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        if len(self._words) > _REMEMBERED or self._held > _REMEMBERED_BYTES:
            self._words.clear()
            self._held = 0
        if len(self._fragments) > _REMEMBERED:
            self._fragments.clear()
        new = [k for k, key in enumerate(keys) if key not in self._words]
        at = first[new]
        text = data.tobytes()
        words = [text[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
        written = self._written
        for k, ids in zip(new, self._encode(words) if words else [], strict=True):
            self._words[keys[k]] = known = array("I", ids).tobytes(), b"".join([written[i] for i in ids])
            self._held += len(known[0]) + len(known[1])
        known = [self._words[key] for key in keys]
        ids, bounds = laid_out(pa.array([ids for ids, _ in known], pa.large_binary()), place, row_words)
        text, text_bounds = laid_out(pa.array([d for _, d in known], pa.large_binary()), place, row_words)
        filled = np.diff(text_bounds) > 0
        text = np.delete(text, text_bounds[:-1][filled])
        return ids, bounds, text, text_bounds - np.concatenate(([0], np.cumsum(filled)))


def encode_and_decode(
    docs: DataFrame, vocabulary_file: str, text_column: str = "text", ids_column: str = "token_ids", decoded_column: str = "decoded"
) -> DataFrame:
    """The documents with their token ids (little-endian unsigned 32-bit integers), and the text that these decode to.

    `vocabulary_file` is a `tokenizers` file of a BPE vocabulary with word ends; the Spark driver reads
    it. Texts are whole; null and empty ones have no ids and decode to the empty text. Strings of
    special tokens inside a text are those tokens. Columns of the two names are replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop(ids_column, decoded_column)
    schema = T.StructType([*docs.schema]).add(ids_column, "binary").add(decoded_column, "string")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary.value)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text_column, _ENCODED_BYTES):
                ids, id_bounds, decoded, decoded_bounds = encoder.encode(data, offsets)
                added = [
                    pa.Array.from_buffers(kind, len(rows), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])
                    for kind, values, bounds in ((pa.binary(), ids, id_bounds), (pa.string(), decoded, decoded_bounds))
                ]
                yield pa.record_batch([*rows.columns, *added], names=schema.names)

    return docs.mapInArrow(encoded, schema)


def document_tokens(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of what they decode to."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
