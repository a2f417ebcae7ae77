"""Remove passages of 35 words or more that stand more than once in the corpus.

The index over stretches that differ (see ``repeats``) is a suffix tree grown from the root
in groups of suffixes with a common prefix. The prefix doubles in length from step to step,
and a group left with one suffix is a leaf and goes no further, so prefixes are as long as
it takes to tell suffixes apart. Groups that reach 35 words are the deep internal nodes; the
suffixes below them are the repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.repeats import Unit, find_repeats, removed_items
from stridekit.llm.tables import map_texts
from stridekit.llm.text_arrays import NOT_SPACE, Texts, find_words, prefix_hashes, run_hashes, span_hashes, word_hashes
from stridekit.sources.tables import read_table

WINDOW = 35


def _hashes(texts: Texts, run: int):
    words = find_words(texts, NOT_SPACE)
    hashes = word_hashes(texts, words)
    sums = prefix_hashes(hashes)
    return run_hashes(hashes, run), words.first, lambda a, b: span_hashes(sums, a, b)


def _spans(texts: Texts):
    words = find_words(texts, NOT_SPACE)
    return words.first, words.starts, words.ends


WORDS = Unit(WINDOW, 6, _hashes, _spans)


def deep_nodes(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Node of each suffix at string depth ``depth``, or -1 where the suffix is a leaf above.

    ``words`` numbers the words; ``starts`` are the suffixes, each with ``depth`` words left.
    """
    node = np.full(len(starts), -1, dtype=np.int64)
    alive = np.arange(len(starts))
    label = words.astype(np.int64)  # of the ``length`` words from every position
    length = 1
    while len(alive):
        group = label[starts[alive]]
        if length < depth and 2 * length > depth:
            rest = label[starts[alive] + depth - length]
            group = np.unique(group * len(label) + rest, return_inverse=True)[1]
            length = depth
        shared = np.bincount(group)[group] > 1
        alive, group = alive[shared], group[shared]
        if length == depth:
            node[alive] = group
            break
        joined = label[: len(label) - length] * len(label) + label[length:]
        grown = np.full(len(label), len(label) - 1, dtype=np.int64)
        grown[: len(joined)] = np.unique(joined, return_inverse=True)[1]
        label = grown
        length *= 2
    return node


def windows_that_repeat(texts: Texts, window: int, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of every window that stands at another place too, in order."""
    words = find_words(texts, NOT_SPACE)
    numbers = np.unique(word_hashes(texts, words), return_inverse=True)[1]
    counts = np.maximum(0, np.diff(words.first) - window + 1)
    piece = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    node = deep_nodes(numbers, words.first[piece] + offset, window)
    below = np.flatnonzero(node >= 0)
    below = below[np.lexsort((place[piece[below]] + offset[below], node[below]))]
    opens = np.flatnonzero(np.append(True, node[below][1:] != node[below][:-1])[: len(below)])
    at = place[piece[below]] + offset[below]
    sizes = np.diff(np.append(opens, len(below)))
    # The same place can come up twice when an anchor is dealt out in blocks.
    several = np.repeat(at[opens] != at[opens + sizes - 1], sizes) if len(below) else np.empty(0, bool)
    chosen = np.sort(below[several])
    return piece[chosen], offset[chosen]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id, text``).

    Every word covered by a run of 35 words that also starts elsewhere, in this text or in
    another, is removed at all its places. ``kept`` joins the other words by single spaces.
    Null and empty texts have no words. Rows that repeat an id are texts like any others; a
    null id stays null. Other columns are ignored. ``doc_id`` must be an integer.
    """

    def start():
        def step(rows, texts):
            words = find_words(texts, NOT_SPACE)
            gone = removed_items(rows, words.first, WINDOW)
            sums = np.append(0, np.cumsum(gone))
            kept = []
            data = texts.data.tobytes()
            starts, ends = words.starts.tolist(), words.ends.tolist()
            for a, b in zip(words.first[:-1], words.first[1:]):
                kept.append(b" ".join([data[starts[i] : ends[i]] for i in (a + np.flatnonzero(~gone[a:b])).tolist()]).decode("utf-8", "replace"))
            removed = sums[words.first[1:]] - sums[words.first[:-1]]
            return [rows.column(0), np.diff(words.first).astype(np.int64), removed, pa.array(kept, pa.string())]

        return step

    found = find_repeats(docs, WORDS, windows_that_repeat, spare_first=False)
    return map_texts(found, "text", "doc_id long, n_words long, n_removed long, kept string", start)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that repeat in the corpus."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
