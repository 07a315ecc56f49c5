"""Conversations written as training text, assembled column-wise into one buffer per batch."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OPEN, _NAMED, _CLOSE = (np.frombuffer(x, np.uint8) for x in (b"<turn ", b">", b"</turn>\n"))
_ESCAPE = ord("\\")
_ESCAPED = np.zeros(256, bool)
_ESCAPED[[_ESCAPE, ord("<"), ord(">")]] = True
_TURN = re.compile(rb"<turn ((?:[^\\<>]|\\.)*+)>((?:[^\\<>]|\\.)*+)</turn>\n", re.DOTALL)

FORMATTED = "conv_id long, part int, more boolean, formatted string, loss_spans array<long>"


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _place_escaped(out: np.ndarray, begins: np.ndarray, data: np.ndarray, offsets: np.ndarray, marks: np.ndarray) -> None:
    """Copies every row's bytes to its place, with an escape before each marked one."""
    before = np.concatenate(([0], np.cumsum(marks)))
    at = np.repeat(begins - offsets[:-1] - before[offsets[:-1]], np.diff(offsets)) + np.arange(len(data)) + before[1:]
    out[at] = data
    out[at[marks] - 1] = _ESCAPE


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer, each turn's bounds in it, and each text's first and last byte."""
    (role, role_at), (text, text_at) = _bytes_of(roles), _bytes_of(texts)
    role_marks, text_marks = _ESCAPED[role], _ESCAPED[text]
    grown = [
        np.diff(at + np.concatenate(([0], np.cumsum(marks)))[at]) for at, marks in ((role_at, role_marks), (text_at, text_marks))
    ]
    bounds = np.concatenate(([0], np.cumsum(len(_OPEN) + grown[0] + len(_NAMED) + grown[1] + len(_CLOSE))))
    out = np.empty(bounds[-1], np.uint8)
    role_begins = bounds[:-1] + len(_OPEN)
    text_begins = role_begins + grown[0] + len(_NAMED)
    text_ends = text_begins + grown[1]
    for fixed, begins in ((_OPEN, bounds[:-1]), (_NAMED, text_begins - len(_NAMED)), (_CLOSE, text_ends)):
        out[begins[:, None] + np.arange(len(fixed))] = fixed
    _place_escaped(out, role_begins, role, role_at, role_marks)
    _place_escaped(out, text_begins, text, text_at, text_marks)
    return out, bounds, np.stack([text_begins, text_ends], 1)


def _formatted(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    part = 0

    def write(turns: pa.Table, more: bool) -> pa.RecordBatch:
        """One row per conversation in the turns; the last one has more parts if `more`."""
        nonlocal part
        turns = turns.combine_chunks()
        role, text = (turns.column(c).combine_chunks() for c in ("role", "text"))
        out, bounds, texts = assemble(role, text)
        conversation = turns.column("conv_id").combine_chunks()
        filled, null = conversation.fill_null(0).to_numpy(), conversation.is_null().to_numpy(zero_copy_only=False)
        begins = np.flatnonzero(np.concatenate(([True], (filled[1:] != filled[:-1]) | (null[1:] != null[:-1]))))
        upto = np.append(begins, len(filled))
        learnt = np.asarray(role.fill_null("").to_pylist(), object) == "assistant"
        spans = (texts - np.repeat(bounds[begins], np.diff(upto))[:, None])[learnt]
        counts = np.concatenate(([0], np.cumsum(learnt)))[upto] * 2
        parts = np.zeros(len(begins), np.int32)
        parts[0] = part
        further = np.zeros(len(begins), bool)
        further[-1] = more
        part = int(parts[-1]) + 1 if more else 0
        return pa.record_batch(
            {
                "conv_id": conversation.take(pa.array(begins)),
                "part": parts,
                "more": further,
                "formatted": pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(bounds[upto].copy()), pa.py_buffer(out)]).cast(pa.string()),
                "loss_spans": pa.ListArray.from_arrays(counts.astype(np.int32), spans.ravel().astype(np.int64)),
            }
        )

    for batch in batches:
        if not len(batch):
            continue
        # Only the next turn shows that a conversation goes on, so a part waits for it.
        if sum(b.nbytes for b in held) > part_bytes and held[-1].column("conv_id")[-1].as_py() == batch.column("conv_id")[0].as_py():
            yield write(pa.Table.from_batches(held), True)
            held = []
        last = batch.column("conv_id")[-1].as_py()
        same = batch.column("conv_id").to_pylist()
        begin = len(same)
        while begin and same[begin - 1] == last:
            begin -= 1
        if held and (begin or held[-1].column("conv_id")[-1].as_py() != last):
            yield write(pa.Table.from_batches([*held, batch.slice(0, begin)]), False)
            held = []
        elif begin:
            yield write(pa.Table.from_batches([batch.slice(0, begin)]), False)
        held.append(batch.slice(begin))
    if held:
        yield write(pa.Table.from_batches(held), False)


def format_conversations(turns: DataFrame, part_bytes: int = 32 << 20) -> DataFrame:
    r"""One training text per conversation, its turns in order, from rows of `conv_id`, `turn`, `role` and `text`.

    A turn reads `<turn ROLE>TEXT</turn>` and a line end. A backslash goes before every `\`, `<` and `>`
    inside roles and texts, so no text can pass for a mark. `loss_spans` holds the first and the last
    byte (exclusive) of every assistant text in the formatted UTF-8, one pair after the other.

    Null roles and texts are empty. Rows with one turn number go by role, then text; all are kept. Rows
    without a conversation id form one conversation. A conversation beyond some `part_bytes` comes in
    several rows, numbered by `part`, all but the last with `more`; they follow each other in their partition.
    """
    return (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"), "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(lambda batches: _formatted(batches, part_bytes), FORMATTED)
    )


def _unescaped(text: bytes) -> bytes:
    return re.sub(rb"\\(.)", rb"\1", text, flags=re.DOTALL) if b"\\" in text else text


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = chars = 0
    for batch in batches:
        rows = []
        for conv_id, more, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "more", "formatted", "loss_spans")), strict=True):
            data = text.encode()
            chars += len(text)
            end = 0
            for turn in _TURN.finditer(data):
                if turn.start() != end:
                    raise ValueError(f"conversation {conv_id} can't be read back at byte {end}")
                end = turn.end()
                n_turns += 1
                turns.update(_unescaped(turn[1]) + b"\n" + _unescaped(turn[2]) + b"\n")
            for begin, stop in zip(spans[::2], spans[1::2], strict=True):
                learnt = _unescaped(data[begin:stop])
                loss.update(learnt)
                loss_chars += len(learnt.decode())
            if not more:
                rows.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = chars = 0
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What is read back from formatted conversations: turns, the text under the loss mask, and digests of both."""
    return formatted.mapInArrow(
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
