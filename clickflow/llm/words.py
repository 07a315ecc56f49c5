"""Words of whole text columns as numpy arrays: spans, 64-bit hashes and hashes of word runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_PLAIN = _LOWER.copy()
_PLAIN[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 0x20

_BASE = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 20
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1]))]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, _BLOCK)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def text_blocks(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their UTF-8 bytes and row offsets, each of about max_bytes or one longer row.

    Null texts count as empty.
    """
    texts = batch.column(column)
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        own = offsets[row : end + 1]
        yield batch.slice(row, end - row), data[own[0] : own[-1]], own - own[0]
        row = end


def bundles(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.Table]:
    """All rows again in tables of about max_bytes of text, or one longer row."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for rows, data, _ in text_blocks(batch, column, max_bytes):
            if held and size + len(data) > max_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(rows)
            size += len(data)
    if held:
        yield pa.Table.from_batches(held)


def laid_out(entries: pa.Array | pa.ChunkedArray, places: np.ndarray | pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the binary entries at `places` in a row, and where those before each bound among the places end."""
    taken = entries.cast(pa.large_binary()).take(pa.array(places) if isinstance(places, np.ndarray) else places)
    taken = taken.combine_chunks() if isinstance(taken, pa.ChunkedArray) else taken
    if not len(taken):
        return np.empty(0, np.uint8), np.zeros(len(bounds), np.int64)
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset : taken.offset + len(taken) + 1]
    return np.frombuffer(taken.buffers()[2] or b"", np.uint8), offsets[bounds]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each row the number of words before it (one more entry than rows).

    A word is a run of bytes other than the space and the ASCII controls 9 to 13; none spans two rows.
    """
    inside = ~_SPACE[data]
    before = np.empty_like(inside)
    after = np.empty_like(inside)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        part = data[low : ends[upto - 1]]
        up, down = _powers_of_base(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up, out=sums[1:])
        first, last = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = mix((sums[last] - sums[first]) * down[first])
        done = upto
    return out


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without ASCII case and punctuation, and each row's bounds in them."""
    data = _PLAIN[data]
    starts, ends, bounds = word_spans(data, offsets)
    return word_hashes(data, starts, ends), bounds


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive entries of words: len(words) - length + 1 values, or none.

    Doubling builds them: two runs of one length make a run of twice that length.
    """
    if len(words) < length:
        return np.empty(0, np.uint64)
    runs, size = words, 1
    while size < length:
        step = min(size, length - size)
        runs = mix(runs[:-step] * np.uint64(0xD6E8FEB86659FD93) + np.uint64(size + step)) + runs[step:]
        size += step
    return mix(runs)


def runs_within_rows(row_words: np.ndarray, length: int) -> np.ndarray:
    """Whether the run that starts at each word (but the last length - 1) stays in one row."""
    total = int(row_words[-1])
    if total < length:
        return np.empty(0, bool)
    inside = np.ones(total, bool)
    for back in range(1, length):
        at = row_words[1:] - back
        inside[at[at >= row_words[:-1]]] = False
    return inside[: total - length + 1]
