"""Whole texts as flat byte arrays: words, lines and their hashes without a Python loop per word.

Arrow hands a task its texts as one buffer. The functions here find the words and lines of
all texts of a slice at once. A word is a run of characters other than the ASCII white space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about so many bytes, which bounds the arrays made for them.
# A text longer than this gets a slice of its own.
SLICE_BYTES = 2_000_000

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Texts:
    """Consecutive texts: ``data[starts[i]:starts[i + 1]]`` are the UTF-8 bytes of text i."""

    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.starts[i + 1]].tobytes()


@dataclass
class Spans:
    """Byte spans within texts, in order, with the text that each one lies in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def as_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of an Arrow string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[at[0] : at[-1]], at - at[0])


def slices(texts: Texts, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut texts into runs of whole texts of about ``max_bytes``: (first, end, texts)."""
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(texts.starts, texts.starts[lo] + max_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), len(texts))
        a, b = texts.starts[lo], texts.starts[hi]
        yield lo, hi, Texts(texts.data[a:b], texts.starts[lo : hi + 1] - a)
        lo = hi


def words(texts: Texts, white: np.ndarray = WHITE) -> Spans:
    """The words of every text; ``white`` tells for each byte value whether it lies between words."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~white[texts.data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = texts.starts[1:-1]
    cut = edges[(edges > 0) & (edges < len(texts.data))]
    opens[cut] = inside[1:-1][cut]
    closes[cut - 1] = inside[1:-1][cut - 1]
    start = np.flatnonzero(opens)
    counts = np.diff(np.searchsorted(start, texts.starts))
    return Spans(start, np.flatnonzero(closes) + 1, np.repeat(np.arange(len(texts)), counts))


def lines(texts: Texts) -> Spans:
    r"""The non-empty lines that splitting every text at ``\n`` gives."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.union1d(breaks + 1, texts.starts[:-1])
    start = start[start < len(texts.data)]
    text = np.searchsorted(texts.starts, start, "right") - 1
    end = np.minimum(np.append(breaks, len(texts.data))[np.searchsorted(breaks, start)], texts.starts[text + 1])
    filled = end > start
    return Spans(start[filled], end[filled], text[filled])


_powers = np.ones((2, 1), np.uint64)


def _powers_up_to(size: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, kept for later calls."""
    global _powers
    if _powers.shape[1] < size:
        made = np.empty((2, max(size, SLICE_BYTES + 1)), np.uint64)
        made[:, 0] = 1
        made[0, 1:] = _BASE
        made[1, 1:] = pow(int(_BASE), -1, 2**64)
        if size > SLICE_BYTES + 1:  # not kept: one very long text should not fill the memory for good
            return np.cumprod(made, axis=1, out=made)
        _powers = np.cumprod(made, axis=1, out=made)
    return _powers


class Hasher:
    """64-bit hashes of byte spans of one array, each at constant cost.

    Equal bytes have equal hashes, in any array. Two different spans agree with a chance of
    about one in 2**64, so comparing hashes within one text stands for comparing the bytes.
    """

    def __init__(self, data: np.ndarray):
        self._powers = _powers_up_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._powers[0, : len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._powers[1, start])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their sums and products stay well distributed."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hash(word: str) -> int:
    """The hash that a ``Hasher`` gives to this word in any text."""
    raw = np.frombuffer(word.encode(), np.uint8)
    return int(Hasher(raw)(np.array([0]), np.array([len(raw)]))[0])


def code_points(data: np.ndarray) -> np.ndarray:
    """True at the first byte of each character."""
    return (data & 0xC0) != 0x80


def occurs_twice(keys: np.ndarray) -> np.ndarray:
    """Whether another key equals each one."""
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(keys), bool)
    return again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys


def map_batches(function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function as ``mapInArrow`` wants it. It gets rows of a few MB at a time, however
    many Spark hands over at once, and never an empty batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, batch.num_rows * 2 * SLICE_BYTES // max(batch.nbytes, 1))
            for first in range(0, batch.num_rows, step):
                yield function(batch.slice(first, step))

    return run
