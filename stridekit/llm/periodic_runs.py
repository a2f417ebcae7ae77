"""Find stretches of text that repeat the same few words over and over, and cut them down.

A run is a stretch with period q (words q apart are equal, and no smaller q does) that holds at
least four periods and six words, taken as far as the period goes. Runs are found by matching a
text with itself nearby:

1. Words are cut into dyadic blocks: at every level, blocks of b = 2, 4, 8 ... words that start at
   multiples of b. A run with a period from b / 2 to b holds a whole block, and the nearest place
   where that block stands again in the run is exactly one period away.
2. Suffixes are sorted by prefixes of doubling length, so at each level the suffixes that begin with
   a block are one range of the suffix array. A wavelet tree over the array gives the next larger
   and next smaller start in that range, hence the distances that may be periods.
3. Each such distance is carried on to both sides by comparing hashes of growing length.

Texts are handled a few megabytes at a time. Each text has symbols of its own, so nothing matches
across texts, and suffixes whose first two words stand only once in their text are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import map_texts
from stridekit.llm.text_arrays import NOT_SPACE, find_words, mix, prefix_hashes, run_hashes, span_hashes, word_hashes
from stridekit.sources.tables import read_table

PERIODS = 4
LEAST_WORDS = 6


class WaveletTree:
    """Order statistics over any range of an array of integers below ``2 ** bits``."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.append(0, np.cumsum(~ones))
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in each range ``low:high`` are below ``bound``."""
        count = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = (bound >> bit & 1).astype(bool)
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def at_rank(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones in each range."""
        value = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (b - a), rank)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def _groups(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the group of each item of a sorted array begins, and its size."""
    opens = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    sizes = np.diff(np.append(opens, len(ordered)))
    return np.repeat(opens, sizes), np.repeat(sizes, sizes)


def block_ranges(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """A suffix array over the suffixes whose first two symbols recur, and for every block that
    recurs a row ``start, length, low, high``: the suffixes in ``low:high`` begin with it.

    Blocks of up to ``longest`` symbols are looked at.
    """
    none = np.empty((0, 4), dtype=np.int64)
    n = len(symbols)
    pairs = run_hashes(symbols, 2)
    if not len(pairs):
        return np.empty(0, np.int64), none
    order = np.argsort(pairs, kind="stable")
    first, size = _groups(pairs[order])
    suffixes = order[size > 1]
    # Names of the classes of suffixes with an equal prefix; the length doubles in every step.
    name = np.zeros(n + 1, dtype=np.int64)
    name[order] = first + len(suffixes) + 1
    name[n - 1] = n + len(suffixes) + 1
    slot = np.arange(len(suffixes))
    active = suffixes.copy()
    first, size = _groups(pairs[active]) if len(active) else (active, active)
    name[active] = first + 1
    length, blocks = 2, [none]
    while len(active) and length <= longest:
        whole = active % length == 0
        low = name[active[whole]] - 1
        blocks.append(np.column_stack([active[whole], np.full(len(low), length), low, low + size[whole]]))
        key = name[active] * (2 * n + 2) + name[np.minimum(active + length, n)]
        order = np.argsort(key, kind="stable")
        active = active[order]
        suffixes[slot] = active
        first, size = _groups(key[order])
        name[active] = slot[first] + 1
        recurs = size > 1
        active, slot, size = active[recurs], slot[recurs], size[recurs]
        length *= 2
    return suffixes, np.concatenate(blocks)


def _reach(sums: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many symbols from ``a`` and ``b`` on (``step`` 1) or before them (-1) are equal."""
    found = np.zeros(len(a), dtype=np.int64)
    size = 1 << int(limit.max(initial=0)).bit_length()
    while size:
        grown = found + size
        fits = np.flatnonzero(grown <= limit)
        x, y = (p[fits] + (found[fits] if step > 0 else -grown[fits]) for p in (a, b))
        equal = span_hashes(sums, x, x + size) == span_hashes(sums, y, y + size)
        found[fits[equal]] += size
        size >>= 1
    return found


def find_runs(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows ``text, start, length, period`` in order; text i has ``symbols[bounds[i]:bounds[i + 1]]``."""
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    symbols = mix(symbols + mix(text.astype(np.uint64)))
    suffixes, blocks = block_ranges(symbols, int(sizes.max(initial=0)) // 2)
    tree = WaveletTree(suffixes, len(symbols).bit_length())
    start, length, low, high = blocks.T
    rank = tree.smaller(low, high, start)
    candidates = []
    for neighbour, exists in ((rank + 1, rank + 1 < high - low), (rank - 1, rank > 0)):
        here, size = start[exists], length[exists]
        there = tree.at_rank(low[exists], high[exists], neighbour[exists])
        period = np.abs(there - here)
        near = (period <= size) & ((2 * period > size) | (size == 2))
        candidates.append(np.column_stack([np.minimum(here, there)[near], period[near]]))
    at, period = np.unique(np.concatenate(candidates), axis=0).T
    first, end = bounds[text[at]], bounds[text[at] + 1]
    sums = prefix_hashes(symbols)
    before = _reach(sums, at, at + period, at - first, -1)
    after = _reach(sums, at, at + period, end - at - period, 1)
    runs = np.unique(np.column_stack([text[at], at - before - first, before + after + period, period]), axis=0)
    runs = runs[runs[:, 2] >= np.maximum(PERIODS * runs[:, 3], LEAST_WORDS)]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` is an array of ``start, length, period`` in words from 0, by start, then period.
    ``collapsed`` joins by single spaces the words that are left when every run keeps only its
    first period. Null and empty texts have no words; repeated rows are answered each; a null id
    is kept. Other columns are ignored.
    """

    def start():
        def step(rows, texts):
            words = find_words(texts, NOT_SPACE)
            runs = find_runs(word_hashes(texts, words), words.first)
            change = np.zeros(len(words.starts) + 1, dtype=np.int64)
            begin = words.first[runs[:, 0]] + runs[:, 1]
            np.add.at(change, begin + runs[:, 3], 1)
            np.add.at(change, begin + runs[:, 2], -1)
            kept = np.cumsum(change[:-1]) == 0
            data = texts.data.tobytes()
            starts, ends = words.starts.tolist(), words.ends.tolist()
            collapsed = [
                b" ".join([data[starts[i] : ends[i]] for i in (a + np.flatnonzero(kept[a:b])).tolist()]).decode("utf-8", "replace")
                for a, b in zip(words.first[:-1], words.first[1:])
            ]
            fields = [pa.array(runs[:, i].astype(np.int64)) for i in (1, 2, 3)]
            offsets = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            return [rows.column(0), np.diff(words.first).astype(np.int64), lists, pa.array(collapsed, pa.string())]

        return step

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_texts(docs.select("doc_id", "text"), "text", schema, start)


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods and digests of all runs and of
    the collapsed text.

    ``start, length, period, exponent_milli`` describe the run with the greatest length / period
    (of equals the first, then the one with the smallest period); they are null without a run.
    """
    size, period = F.col("r.length"), F.col("r.period")
    # Whole periods first, then the part of one: exact for any period below 2 ** 26 words.
    ranked = F.transform(
        "runs",
        lambda r: F.struct(
            -F.floor(r["length"] / r["period"]).alias("whole"),
            (-(r["length"] % r["period"]) / r["period"]).alias("rest"),
            r["start"].alias("start"),
            r["period"].alias("period"),
            r["length"].alias("length"),
        ),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("r", F.array_min(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("r.start").alias("start"),
        size.alias("length"),
        period.alias("period"),
        F.floor(1000 * size / period).cast("long").alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"),
    )


def document_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periodic runs of every document."""
    return run_digests(periodic_runs(read_table(spark, tables_dir, "documents")))
