"""Remove every byte string of 100 bytes or more that already stood earlier in the corpus.

The index over stretches that differ (see ``repeats``) is a Burrows-Wheeler transform. The
lengths of common prefixes between neighbouring suffixes are found in increasing order: the
interval of the empty string is extended backwards by every byte, breadth first, and each
round marks the borders whose common prefix is one byte longer. The rounds stop at the
minimum length; suffixes with no border between them then share at least that much.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.repeats import Unit, find_repeats, removed_items
from stridekit.llm.tables import map_texts
from stridekit.llm.text_arrays import Texts, binary_column, mix, prefix_hashes, span_hashes
from stridekit.sources.tables import read_table

WINDOW = 100


def _hashes(texts: Texts, run: int):
    """Run hashes of 24 bytes: three machine words read at every byte."""
    data = np.append(texts.data, np.zeros(8, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        data = data[:-width] | (data[width:] << np.uint64(8 * width))
    n = max(0, len(texts.data) - run + 1)
    words = data * np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(29)
    found = words[:n] + words[8 : 8 + n] * np.uint64(0xD6E8FEB86659FD93) + words[16 : 16 + n] * np.uint64(0xA0761D6478BD642F)
    found ^= found >> np.uint64(32)
    found *= np.uint64(0x9E3779B97F4A7C15)
    sums = prefix_hashes(texts.data)
    return found, texts.offsets, lambda a, b: span_hashes(sums, a, b)


BYTES = Unit(WINDOW, 24, _hashes, lambda texts: (texts.offsets, None, None))


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of at least their first ``depth`` symbols (each below 512)."""
    n = len(symbols)
    padded = np.append(symbols, np.zeros(8, symbols.dtype)).astype(np.int64)
    key = np.zeros(n, dtype=np.int64)
    for i in range(7):
        key = key << 9 | padded[i : i + n]
    length = 7
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        if length >= depth:
            return order
        later = np.zeros(n, dtype=np.int64)
        later[: max(0, n - length)] = rank[length:] + 1
        key = rank * (n + 1) + later
        length *= 2


def prefix_borders(transform: np.ndarray, minimum: int) -> np.ndarray:
    """Mark the borders between neighbouring suffixes that share fewer than ``minimum`` symbols.

    ``transform`` holds the symbol before each suffix, in suffix order. The interval behind a
    new border is extended backwards by each of its symbols: the first suffix there with a
    symbol before it leads to a border whose common prefix is one symbol longer. Occurrences
    behind the next border belong to that one, so short intervals cost little.
    """
    n = len(transform)
    by_symbol = np.argsort(transform, kind="stable")
    extended = np.empty(n, dtype=np.int64)  # where the suffix with one more symbol stands
    extended[by_symbol] = np.arange(n)
    ordered = transform[by_symbol]
    same = np.append(False, ordered[1:] == ordered[:-1])
    before = np.empty(n, dtype=np.int64)  # the previous suffix with the same symbol
    before[by_symbol] = np.where(same, np.append(-1, by_symbol[:-1]), -1)
    marked = np.append(~same, True)
    fresh = np.flatnonzero(~same)
    for _ in range(1, minimum):
        borders = np.flatnonzero(marked)
        sizes = borders[np.searchsorted(borders, fresh, side="right")] - fresh
        ends = np.cumsum(sizes)
        inside = np.repeat(fresh - ends + sizes, sizes) + np.arange(ends[-1])
        reached = extended[inside[before[inside] < np.repeat(fresh, sizes)]]
        fresh = reached[~marked[reached]]
        if not len(fresh):
            break
        marked[fresh] = True
        fresh.sort()
    return marked[:n]


def windows_seen_earlier(texts: Texts, window: int, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of every window that also stands at a smaller place, in order."""
    bounds = texts.offsets
    # Separators keep pieces apart; byte values move up by one for them.
    symbols = np.zeros(len(texts.data) + len(texts), dtype=np.uint16)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    symbols[np.arange(len(texts.data)) + owner] = texts.data.astype(np.uint16) + 1
    order = suffix_order(symbols, window)
    borders = prefix_borders(symbols[order - 1], window)
    group = np.empty(len(symbols), dtype=np.int64)
    group[order] = np.cumsum(borders)
    counts = np.maximum(0, np.diff(bounds) - window + 1)
    pieces = np.repeat(np.arange(len(texts)), counts)
    offsets = np.arange(len(pieces)) - np.repeat(np.cumsum(counts) - counts, counts)
    own = group[bounds[pieces] + pieces + offsets]
    at = place[pieces] + offsets
    earliest = np.full(int(group.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, own, at)
    later = np.flatnonzero(at > earliest[own])
    return pieces[later], offsets[later]


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id, text``).

    Every byte covered by a 100-byte string that also starts earlier (in a text with a
    smaller id, or before in the same text) is removed; ``n_spans`` counts the removed runs
    and ``kept`` has the remaining bytes. Null texts are empty. A null id counts as the
    smallest. Texts that share an id are ordered by a hash of the text; rows that repeat both
    are the same text and keep what is new in it. Other columns are ignored. ``doc_id`` must
    be an integer.
    """

    def start():
        def step(rows, texts):
            gone = removed_items(rows, texts.offsets, WINDOW)
            sums = np.append(0, np.cumsum(gone))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            opens[filled] = gone[filled]
            spans = np.append(0, np.cumsum(opens))
            a, b = texts.offsets[:-1], texts.offsets[1:]
            removed = sums[b] - sums[a]
            kept = binary_column(texts.data[~gone], np.append(0, np.cumsum(b - a - removed)))
            return [rows.column(0), b - a, removed, spans[b] - spans[a], kept]

        return step

    found = find_repeats(docs, BYTES, windows_seen_earlier, spare_first=True)
    return map_texts(found, "text", "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", start)


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the byte strings that stood earlier."""
    cut = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
