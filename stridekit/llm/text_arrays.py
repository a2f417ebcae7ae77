"""Whole texts as numpy arrays: Arrow string columns cut into byte buffers, words found and
hashed without a Python step per word.

A buffer holds several texts end to end and is kept to a few megabytes (a longer text is a
buffer of its own), so memory in a task depends on the longest text, not on the partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BUFFER_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {}


def _class_table(excluded_ranges) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for low, high in excluded_ranges:
        table[low : high + 1] = False
    return table


# Bytes that belong to a word. Every byte of a non-ASCII character is 0x80 or more.
NOT_SPACE = _class_table([(0x20, 0x20), (0x09, 0x0D)])
LETTER_OR_DIGIT = _class_table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32


class Texts(NamedTuple):
    """``data`` holds the UTF-8 bytes of rows ``first_row`` .. of a record batch;
    text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of a buffer in order; those of text i are ``first[i]`` .. ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_buffers(column: pa.Array, max_bytes: int = BUFFER_BYTES) -> Iterator[Texts]:
    """Cut a string column (null counts as empty) into buffers of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        end = min(end, n)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def find_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` that do not cross from one text into the next."""
    inside = word_bytes[texts.data]
    if not inside.any():
        none = np.empty(0, np.int64)
        return Words(none, none, np.zeros(len(texts.offsets), np.int64))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(texts.offsets))
    first_byte, last_byte = texts.offsets[filled], texts.offsets[filled + 1] - 1
    begins[first_byte] = inside[first_byte]
    closes[last_byte] = inside[last_byte]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.offsets))


def _power_table(n: int, base: np.uint64) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BUFFER_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * BUFFER_BYTES:
            _powers[base] = table
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    out = values ^ (values >> np.uint64(32))
    out *= _STEP
    out ^= out >> np.uint64(29)
    out *= _BASE
    out ^= out >> np.uint64(32)
    return out


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``span_hashes`` turns two of them into the hash of a span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = (data.astype(np.uint64) + np.uint64(1)) * _power_table(len(data), _BASE)
    np.cumsum(terms, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal spans have equal hashes wherever they stand."""
    plain = (sums[ends] - sums[starts]) * _power_table(len(sums), _BASE_INVERSE)[starts]
    return mix(plain + (ends - starts).astype(np.uint64) * _STEP)


def word_hashes(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    data = LOWER_ASCII[texts.data] if lower else texts.data
    return span_hashes(prefix_hashes(data), words.starts, words.ends)


def fold_case(texts: Texts) -> Texts:
    """The texts without differences of case in any script.

    Folding turns word characters into word characters only, so each text keeps its number of words.
    """
    parts = []
    for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
        part = texts.data[start:end].tobytes()
        if part.isascii():
            parts.append(part.lower())
        else:
            parts.append(part.decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape"))
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int64)
    return Texts(texts.first_row, np.frombuffer(b"".join(parts), dtype=np.uint8), offsets)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive items, by start position."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    return joint_hashes([hashes[i : i + n] for i in range(length)])


def joint_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Hash of the items at each place of equally long arrays, as ``run_hashes`` gives it."""
    out = parts[0].copy()
    for part in parts[1:]:
        out *= _STEP
        out += part
    return mix(out)


def hash_text(text: str) -> int:
    """The hash that ``word_hashes`` gives to this word."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return int(span_hashes(prefix_hashes(data), np.array([0]), np.array([len(data)]))[0])


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit integers of a Spark ``long`` column."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values that stand end to end in ``data``."""
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )
