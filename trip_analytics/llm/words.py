"""Words of whole Arrow text columns as numpy arrays.

The operators that work on word sequences all need the same thing from a
batch of texts: where each word starts and ends, which text it belongs to,
and a 64-bit hash of it.  Computing that over the column's byte buffer at once
costs a few nanoseconds a byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one set of arrays covers at most, unless one text is longer.
CHUNK_BYTES = 1 << 18


def _byte_table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)], dtype=bool)


#: Anything but space, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: ASCII digits and lower-case letters, and every byte of a non-ASCII character.
LOWER_ALNUM = _byte_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
#: Upper-case ASCII letters to lower case, other bytes unchanged.
TO_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GRAM_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size`` at least."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), np.uint64(base))
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into pieces of about ``max_bytes``; yields (first row, piece).

    Nulls become empty texts.  A single longer text is a piece of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """A 64-bit hash of each byte range: a polynomial in its bytes, then mixed.

    Another odd ``base`` gives hashes that are independent of the first ones.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(base, len(data))[: len(data)], out=sums[1:])
    inverse = _INVERSE if base == _BASE else pow(base, -1, 2**64)
    return mix((sums[ends] - sums[starts]) * _power_table(inverse, len(data) + 1)[starts])


class Words:
    """Word boundaries and hashes of one piece of a text column.

    ``data`` holds the bytes of all texts, ``starts`` and ``ends`` the byte
    range of every word in it, and words ``rows[i]`` to ``rows[i + 1]`` belong
    to text ``i``.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = False):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.empty(0, np.uint8)
        self.data = TO_LOWER[data] if lower else data
        self.text_starts = offsets - offsets[0]
        inside = word_bytes[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        # a word ends with its text, even where the next text starts with a word
        filled = self.text_starts[:-1][np.diff(self.text_starts) > 0]
        begins[filled] = inside[filled]
        stops[filled[1:] - 1] = inside[filled[1:] - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.rows = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive word hashes from each position that has as many."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += words[k : k + n] * _GRAM_FACTORS[k]
    return mix(total)


def gram_rows(rows: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """For each position of :func:`gram_hashes`, whether its words are of one text."""
    inside = np.ones(max(0, n_words - size + 1), bool)
    for k in range(1, size):
        cut = rows[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return inside
