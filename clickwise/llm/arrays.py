"""Text columns as byte arrays: slices of bounded size, word spans and hashes of spans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that a task handles at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, one text after another, and the n + 1 bounds of the texts (null: empty)."""
    column = column.fill_null("").cast(pa.large_string())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts in column `text` of each have about `limit` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def lower(raw: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return raw + ((raw >= 65) & (raw <= 90)) * np.uint8(32)


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes other than blank, tab and line ends), and the first word of each text (n + 1)."""
    inside = np.ones(len(raw) + 1, bool)
    inside[:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    inside[-1] = False
    before = np.zeros(len(raw) + 1, bool)
    before[1:] = inside[:-1]
    after = inside.copy()
    cuts = bounds[1:-1]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    ended = np.zeros(len(raw) + 1, bool)
    ended[1:] = inside[:-1] & ~after[1:]
    ended[cuts] |= (cuts > 0) & inside[np.maximum(cuts - 1, 0)]
    return starts, np.flatnonzero(ended), np.searchsorted(starts, bounds)


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps))
        _powers = both[0], both[1]
    return _powers[0][: n + 1], _powers[1][: n + 1]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which span_hashes takes the hash of any span of the values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power(len(values))[0][:-1], out=sums[1:])
    return sums


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit hashes whose bits all depend on all bits of the input."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values of each span, the same wherever the span stands."""
    return mixed((sums[ends] - sums[starts]) * _power(len(sums) - 1)[1][starts] + (ends - starts).astype(np.uint64))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each span, one span after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def in_step(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order, longest first, in which sequences are walked side by side, and how many are that long at each step."""
    order = np.argsort(-sizes, kind="stable")
    longest = int(sizes.max(initial=0))
    return order, len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), "right")
