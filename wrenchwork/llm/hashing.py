"""Words of whole texts as 64-bit codes, computed on Arrow string buffers with numpy.

A text is cut into words by a table of word bytes (UTF-8 lead and continuation bytes can be in
the table, so any alphabet works). Each word's code is a polynomial hash, read off one running sum
over the buffer, so no Python string is made per word. Texts are worked on in slices of about
``SLICE_BYTES``, which bounds memory however large a batch is; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WORD64 = 1 << 64


def mix(codes: np.ndarray) -> np.ndarray:
    """Spreads 64-bit codes so that all their bits depend on all input bits."""
    x = codes.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def byte_table(keep: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(keep)] = True
    return table


def ascii_lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


LOWER = ascii_lower_table()
#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE = byte_table(bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D))
#: ASCII digits and letters, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_table(bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum()))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(factor: int) -> np.ndarray:
        out = np.full(n, factor, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return series(_BASE), series(pow(_BASE, -1, _WORD64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse (modulo 2^64), at least ``n`` of each."""
    return _powers(max(SLICE_BYTES * 2, 1 << max(n - 1, 1).bit_length()))


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    codes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    total: np.ndarray

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=kind, count=len(column) + 1 + column.offset)[column.offset :]
    data = column.buffers()[2]
    values = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes: (first text, last text + 1, bytes, offsets)."""
    if len(column) == 0:
        return
    values, offsets = text_buffers(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, j, values[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def running_codes(values: np.ndarray) -> np.ndarray:
    """Running sum from which the code of any byte range can be read (see ``range_codes``)."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[values] * powers(len(values))[0][: len(values)], out=total[1:])
    return total


def range_codes(total: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Codes of the byte ranges [start, stop): equal bytes have equal codes wherever they stand."""
    return mix((total[stops] - total[starts]) * powers(len(total))[1][starts])


def words(values: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of word bytes within each text, as codes in text order."""
    n = len(values)
    if lower:
        values = LOWER[values]
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = word_bytes[values]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    total = running_codes(values)
    return Words(range_codes(total, starts, stops), np.searchsorted(starts, offsets), starts, stops, total)
