"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts are brought to a template form: numbers, names and units after a number become typed
placeholders. Runs of five template words of the documents are hash-joined with those of the
benchmark. A document is reported for an item if it holds at least 0.8 of the item's runs and
0.8 of the words in them agree: plain words do, and so do placeholders with equal values or with
values that stand for each other one to one. Two equal numbers may thus become different ones.

Names are told by their capitals in the benchmark only, inside sentences where most words have
none. A copy may be in capitals, in title case or in lower case, so a document's word can be
read both as itself and as a name if it has a capital or is a name in the benchmark. Each run is
looked up in every such reading that puts names where some run of the benchmark has them.

Only runs that may occur in the benchmark leave the scan. A filter of fixed size (4 million
buckets, 512 KB) tells which, another one tells the benchmark's names; they fill up with a
growing benchmark but never grow.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import map_texts, store
from stridekit.llm.text_arrays import LETTER_OR_DIGIT, Texts, as_long, find_words, fold_case, hash_text, joint_hashes, run_hashes, word_hashes
from stridekit.sources.tables import read_table

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g mg kg gram grams pound pounds ounce ounces ton tons "
    "l ml liter liters litre litres gallon gallons s sec second seconds minute minutes h hour hours day days week "
    "weeks month months year years percent dollar dollars euro euros cent cents mph kmh degrees"
).split()
FILTER_BUCKETS = 1 << 22
_NUMBER, _UNIT, _NAME = (np.uint64(hash_text(x)) for x in ("<number>", "<unit>", "<name>"))
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?:\"|"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
NEARBY = 5
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # runs of LETTER_OR_DIGIT


class _Known(NamedTuple):
    """What documents are compared with: filters of the benchmark's runs and names, and the
    places of names in its runs, each as a number with bit i set for a name at word i."""

    runs: np.ndarray
    names: np.ndarray
    readings: list[int]


def _in_filter(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return buckets[(hashes % np.uint64(FILTER_BUCKETS)).astype(np.int64)]


def _capitals(texts: Texts, starts: np.ndarray, folded: Texts, folded_starts: np.ndarray) -> np.ndarray:
    """Whether the first character of each word changes when case is folded."""
    lead = texts.data[starts]
    width = 1 + (lead >= 0xC0).astype(np.int8) + (lead >= 0xE0) + (lead >= 0xF0)
    changed = np.zeros(len(starts), dtype=bool)
    for i in range(4):
        here = texts.data[np.minimum(starts + i, len(texts.data) - 1)]
        changed |= (width > i) & (here != folded.data[np.minimum(folded_starts + i, len(folded.data) - 1)])
    return changed


def _template_runs(window: int, known: _Known | None):
    """A step for ``map_texts``: template runs with their place, placeholder values and places
    of names. Without ``known``, names are told by capitals and every run is returned."""
    units = np.sort(np.array([hash_text(u) for u in UNITS], dtype=np.uint64))

    def step(rows, texts):
        words, folded = find_words(texts, LETTER_OR_DIGIT), fold_case(texts)
        folded_words = find_words(folded, LETTER_OR_DIGIT)
        plain = word_hashes(folded, folded_words)
        n = len(plain)
        number = _DIGIT[texts.data[words.starts]] if n else np.empty(0, bool)
        capital = _capitals(texts, words.starts, folded, folded_words.starts) if n else np.empty(0, bool)
        doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
        first = np.zeros(n, dtype=bool)
        first[words.first[:-1][np.diff(words.first) > 0]] = True
        after_number = np.zeros(n, dtype=bool)
        after_number[1:] = number[:-1]
        unit = after_number & ~first & np.isin(plain, units)
        if known is None:
            # A name has a capital, no sentence mark stands between it and the word before, and
            # most words around it have none.
            marks = np.append(0, np.cumsum(_ENDS_SENTENCE[texts.data]))
            opens = first.copy()
            opens[1:] |= marks[words.starts[1:]] > marks[words.ends[:-1]]
            low = np.maximum(np.arange(n) - NEARBY, words.first[doc])
            high = np.minimum(np.arange(n) + NEARBY + 1, words.first[doc + 1])
            capitals = np.append(0, np.cumsum(capital))
            name = capital & ~opens & (2 * (capitals[high] - capitals[low]) <= high - low)
        else:
            name = capital | _in_filter(known.names, plain)
        name &= ~(number | unit)
        template = np.where(number, _NUMBER, np.where(unit, _UNIT, plain))
        whole = np.flatnonzero(doc[: max(n - window + 1, 0)] == doc[window - 1 :])
        if known is None:
            runs = run_hashes(np.where(name, _NAME, template), window)[whole]
            named = np.zeros(len(whole), dtype=np.int64)
            for i in range(window):
                named |= name[whole + i].astype(np.int64) << i
            at = whole
        else:
            found = []
            for reading in known.readings:
                at = whole
                places = [i for i in range(window) if reading >> i & 1]
                for i in places:
                    at = at[name[at + i]]
                runs = joint_hashes([np.full(len(at), _NAME) if i in places else template[at + i] for i in range(window)])
                passes = _in_filter(known.runs, runs)
                found.append((at[passes], runs[passes], np.full(np.count_nonzero(passes), reading, dtype=np.int64)))
            at, runs, named = (np.concatenate(x) for x in zip(*found)) if found else (whole[:0], plain[:0], whole[:0])
        spans = at[:, None] + np.arange(window)
        slot = (number | unit)[spans] | (named[:, None] >> np.arange(window) & 1).astype(bool)
        slots = np.where(slot, plain[spans], np.uint64(0)).view(np.int64)
        lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * window, slots.ravel())
        place = at - words.first[doc[at]]
        return [rows.column(0).take(pa.array(doc[at])), as_long(runs), place.astype(np.int32), lists, named]

    return step


def template_runs(rows: DataFrame, id_column: str, window: int, known: Callable[[], _Known | None]) -> DataFrame:
    """``id, run, place, slots, named`` for runs of ``window`` template words of ``text``;
    ``slots`` has the hashed value of each placeholder and 0 elsewhere, and bit i of ``named``
    tells whether word i is read as a name."""
    kind = dict(rows.dtypes)[id_column]
    schema = f"id {kind}, run long, place int, slots array<long>, named long"
    return map_texts(rows.select(id_column, "text"), "text", schema, lambda: _template_runs(window, known()))


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """A packed filter that holds the only column of ``hashes``."""
    buckets = hashes.toDF("h").select(F.expr(f"pmod(h, {FILTER_BUCKETS})").cast("int").alias("b")).distinct().toPandas()["b"]
    passes = np.zeros(FILTER_BUCKETS, dtype=bool)
    passes[buckets.to_numpy(dtype=np.int64)] = True
    return np.packbits(passes)


def _agreeing(old: list[int], new: list[int]) -> int:
    """How many words are equal or stand for each other one to one, the most frequent pairs first."""
    pairs = Counter(zip(old, new))
    agree, taken, given = 0, set(), set()
    for (a, b), n in sorted(pairs.items(), key=lambda p: (-p[1], p[0])):
        free = a not in taken and b not in given
        if a == b or free:
            agree += n
        if free:
            taken.add(a)
            given.add(b)
    return agree


def _agreement(old: pd.Series, new: pd.Series) -> pd.Series:
    return pd.Series([_agreeing(a, b) for a, b in zip(old, new)], dtype="int32")


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 5, containment: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` ``item_id, text``; other columns are
    ignored. ``share`` is the part of the item's distinct runs found in the document, and
    ``changed`` tells whether placeholder values differ from the item's. An item of fewer than
    ``window`` words is one run and only found with its own values. Null or empty texts match
    nothing; a null id is left out. Repeated rows count once.
    """
    items = benchmark.where("item_id is not null").select("item_id", "text")
    size = F.least(F.regexp_count("text", F.lit(WORD)), F.lit(window))
    sizes = sorted(r[0] for r in items.select(size.alias("n")).distinct().collect() if r[0])
    found = [_holding(docs, items.where(size == n), n, containment).where(F.lit(n == window) | ~F.col("changed")) for n in sizes or [window]]
    return reduce(DataFrame.union, found)


def _holding(docs: DataFrame, benchmark: DataFrame, window: int, containment: float) -> DataFrame:
    items = template_runs(benchmark, "item_id", window, lambda: None)
    readings = [r.named for r in items.select("named").distinct().collect()]
    names = items.select(F.explode(F.filter("slots", lambda v, i: F.getbit(F.col("named"), i) == 1)))
    packed = docs.sparkSession.sparkContext.broadcast((_filter_of(items.select("run")), _filter_of(names), readings))
    items = items.select(F.col("id").alias("item_id"), "run", F.col("place").alias("item_place"), F.col("slots").alias("item_slots")).distinct()

    def known():
        runs, names, readings = packed.value
        return _Known(np.unpackbits(runs).astype(bool), np.unpackbits(names).astype(bool), readings)

    found = store(template_runs(docs.where("doc_id is not null"), "doc_id", window, known), "template-runs")
    sizes = items.groupBy(F.col("item_id").alias("_item")).agg(F.countDistinct("run").alias("n_runs"))
    # Texts with long tables have one run at very many places. Each run counts once here, and
    # places are only compared where enough of an item's runs stand in a document.
    once = found.select("id", "run").distinct().join(items.select("item_id", "run").distinct(), "run").groupBy("id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    likely = once.join(sizes, F.col("item_id") == F.col("_item")).where(F.col("n") >= F.lit(containment) * F.col("n_runs"))
    likely = likely.select(F.col("id").alias("_doc"), F.col("item_id").alias("_of"))
    # The words of a pair of runs by their place in the item; the first one carries the run.
    words = F.transform(
        F.arrays_zip("item_slots", "slots"),
        lambda v, i: F.struct((F.col("item_place") + i).alias("at"), v.alias("values"), F.when(i == 0, F.col("run")).alias("run")),
    )
    # A word that recurs in the document is compared along the shift between the two texts
    # that covers most of the item.
    shifts = (
        found.join(likely, F.col("id") == F.col("_doc"))
        .join(items.withColumnRenamed("run", "_run"), (F.col("run") == F.col("_run")) & (F.col("item_id") == F.col("_of")))
        .groupBy(F.col("id").alias("doc_id"), "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.array_distinct(F.flatten(F.collect_list(words))).alias("words"))
    )
    covers = F.struct(F.size("words").alias("n"), (-F.abs("shift")).alias("near"), "shift").alias("covers")
    placed = shifts.select("doc_id", "item_id", covers, F.explode("words").alias("w")).groupBy("doc_id", "item_id", "w.at")
    pairs = placed.agg(F.max("w.run").alias("run"), F.max_by("w.values", "covers").alias("values")).groupBy("doc_id", "item_id")
    pairs = pairs.agg(F.size(F.collect_set("run")).alias("n_found"), F.collect_list("values").alias("words"))
    pairs = pairs.join(sizes, F.col("item_id") == F.col("_item")).where(F.col("n_found") >= F.lit(containment) * F.col("n_runs"))
    return pairs.where(F.pandas_udf(_agreement, "int")("words.item_slots", "words.slots") >= F.lit(containment) * F.size("words")).select(
        "doc_id",
        "item_id",
        "n_runs",
        F.col("n_found").cast("long").alias("n_found"),
        (F.col("n_found") / F.col("n_runs")).alias("share"),
        F.exists("words", lambda w: w["item_slots"] != w["slots"]).alias("changed"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
