"""Scan many texts at once: word spans, line spans and hashes as numpy arrays.

An Arrow string column is one UTF-8 buffer plus offsets.  Everything here works on
that buffer, so the cost is a few nanoseconds a byte however short the words are.
Texts are always scanned whole; a null text is an empty one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = (9, 10, 11, 12, 13, 32)
# Texts are scanned in slices of about this many bytes (a longer text is a slice alone).
SLICE_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
NOT_LINE_FEED = np.ones(256, bool)
NOT_LINE_FEED[10] = False
# Bytes that do not continue a UTF-8 character: one per code point.
STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80

_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C13)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES * 2)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if size <= SLICE_BYTES * 2:
            _powers[name] = have
    return have[:n]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` whose UTF-8 bytes add up to about ``max_bytes``."""
    _, offsets = utf8(texts)
    at, n = 0, len(texts)
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
        end = min(n, max(end, at + 1))
        yield at, end
        at = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    o = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)
    b = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return b[o[0] : o[-1]], o - o[0]


class Spans:
    """Maximal runs of ``inside`` bytes, never across two texts.

    ``start`` and ``end`` are byte positions; runs ``first[i]`` to ``first[i + 1]``
    belong to text ``i``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
        on = inside[data]
        begins, ends = on.copy(), on.copy()
        if len(on):
            begins[1:] &= ~on[:-1]
            ends[:-1] &= ~on[1:]
            edge = offsets[:-1][offsets[:-1] < offsets[1:]]
            begins[edge] = on[edge]
            edge = offsets[1:][offsets[:-1] < offsets[1:]] - 1
            ends[edge] = on[edge]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Runs per text."""
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text of each run."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line (text split at line feeds) and each text's first line.

    A text with k line feeds has k + 1 lines, so an empty text has one empty line."""
    cut = np.flatnonzero(data == 10)
    start = np.concatenate([offsets[:-1], cut + 1])
    end = np.concatenate([cut, offsets[1:]])
    text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, cut, "right") - 1])
    order = np.lexsort((start, text))
    start = start[order]
    end = np.sort(end, kind="stable") if len(end) else end
    # ends sort by text too, as texts follow each other; an empty text's end equals its start
    first = np.searchsorted(text[order], np.arange(len(offsets)))
    return start, end, first


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, equal for equal bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power("up", _STEP, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _power("down", _STEP_INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and each text's first window."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(ends[-1]) + np.repeat(first[:-1] - ends[:-1], counts)
    h = np.zeros(len(at), np.uint64)
    for k in range(width):
        h = h * np.uint64(0xD6E8FEB86659FD93) + words[at + k]
    return mix(h), ends


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per text, given each text's first value."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
