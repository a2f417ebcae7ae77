"""Remove windows that repeat across or inside texts: the part shared by words and bytes.

1. The scan cuts every text into stretches of windows with a common anchor (``anchors``).
   Rows with an anchor that stands nowhere else are dropped after one shuffle. What a text
   repeats in itself is settled in the scan, so a text gives an anchor few rows, and even a
   passage in a third of all texts makes up only a small part of that shuffle.
2. Stretches with equal content are settled there and then. Only where stretches share an
   anchor but differ in content does the text itself have to be looked at: one stretch per
   content goes to an index, which finds the windows that they have in common. An anchor
   with very many contents is dealt out in pairs of blocks.
3. Each text is joined with the windows found in it and cut.

The caller gives the unit (words or bytes) and the index; see ``repeated_passages`` and
``repeated_bytes``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.llm.anchors import find_stretches
from stridekit.llm.tables import block_pairs, by_group, grouped_batches, map_texts
from stridekit.llm.text_arrays import Texts, as_long, binary_column, mix

CONTENTS_AT_ONCE = 20_000
_FIRST_ID = -(1 << 63)


class Unit(NamedTuple):
    """What a window consists of.

    ``run`` items make an anchor. ``hashes(texts, run)`` gives run hashes by item, the bounds
    of each text in items and a function from item spans to content hashes. ``spans(texts)``
    gives the byte where each item begins and ends, or None if items are bytes.
    """

    window: int
    run: int
    hashes: Callable
    spans: Callable


def _repeats_inside(text: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches have a content that stood before in their text, and which one that
    stands in it more than once. Contents are hashes, so one key can hold both."""
    key = content * np.uint64(0xD6E8FEB86659FD93) + text.astype(np.uint64)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, several = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    later[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return later, several


def _cut(unit: Unit, spare_first: bool):
    def start():
        def step(rows, texts):
            run_hashes, bounds, content = unit.hashes(texts, unit.run)
            found = find_stretches(run_hashes, bounds, unit.window, unit.run)
            at = found.start - bounds[found.text]
            owner = pa.array(found.text)
            contents = content(found.start, found.start + found.count + unit.window - 1) >> np.uint64(12)
            later, several = _repeats_inside(found.text, contents)
            # A text that goes on repeating itself would pile up rows under one anchor. All but
            # the first are settled here, so they go anywhere.
            spread = mix(contents + found.start.astype(np.uint64))
            return [
                rows.column(0).take(owner),
                rows.column(1).take(owner),
                at.astype(np.int32),
                found.count.astype(np.int32),
                # Short hashes shuffle less. Anchors that fall together are told apart by the
                # index; contents are compared only under one anchor.
                as_long(np.where(later, spread, found.anchor) >> np.uint64(24)),
                as_long(contents),
                later if spare_first else several,
            ]

        return step

    return start


def _struct_columns(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Owner row and fields of every struct in a list column (null lists are empty)."""
    sizes = np.array(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    flat = lists.flatten()
    fields = {flat.type.field(i).name: c.to_numpy(zero_copy_only=False) for i, c in enumerate(flat.flatten())}
    return np.repeat(np.arange(len(lists)), sizes), fields


def _pieces(unit: Unit):
    """The text of every stretch that the index has to look at."""

    def start():
        def step(rows, texts):
            owner, f = _struct_columns(rows.column(3))
            look = np.flatnonzero(f["look"].astype(bool)) if len(owner) else np.empty(0, np.int64)
            owner, f = owner[look], {k: v[look] for k, v in f.items()}
            first, begins, ends = unit.spans(texts)
            a = first[owner] + f["at"]
            b = a + f["count"] + unit.window - 2
            low, high = (begins[a], ends[b]) if begins is not None else (a, b + 1)
            offsets = np.append(0, np.cumsum(high - low))
            take = np.repeat(low - offsets[:-1], high - low) + np.arange(offsets[-1])
            ids = pa.array(owner)
            return [
                f["anchor"],
                f["rows"],
                rows.column(0).take(ids),
                rows.column(1).take(ids),
                f["at"],
                binary_column(texts.data[take], offsets),
            ]

        return step

    return start


def _search(window: int, index: Callable):
    """Run the index over whole groups and report windows to remove as runs."""

    def run(batches):
        for table, _ in grouped_batches(batches, ["anchor", "block_a", "block_b"], rows=400):
            ids, marks, at = (table[c].to_numpy() for c in ("id", "mark", "at"))
            pieces = table["piece"].combine_chunks()
            offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
            data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            # Where each piece's text stands in the order of all texts.
            order = np.lexsort((marks, ids))
            new = np.append(False, (ids[order][1:] != ids[order][:-1]) | (marks[order][1:] != marks[order][:-1]))
            document = np.empty(len(order), np.int64)
            document[order] = np.cumsum(new)
            piece, offset = index(Texts(0, data, offsets - offsets[0]), window, document << 32 | at)
            opens = np.append(True, (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1))[: len(piece)]
            starts = np.flatnonzero(opens)
            count = np.diff(np.append(starts, len(piece)))
            rows = piece[starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array(marks[rows]), pa.array((at[rows] + offset[starts]).astype(np.int32)), pa.array(count.astype(np.int32))],
                ["id", "mark", "at", "count"],
            )

    return run


def find_repeats(docs: DataFrame, unit: Unit, index: Callable, spare_first: bool) -> DataFrame:
    """``doc_id, text, id, mark, settled, found`` for every row of ``docs``: the windows to
    remove are those of ``settled`` entries with ``gone`` and all of ``found``.

    With ``spare_first`` a window's first occurrence stays, else none does.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST_ID)).alias("id"),
        F.hash("text").alias("mark"),
        "text",
    )
    schema = "id long, mark int, at int, count int, anchor long, content long, known boolean"
    stretches = map_texts(texts, "text", schema, _cut(unit, spare_first))
    order = Window.partitionBy("anchor").orderBy("content", "id", "mark", "at")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    position = F.struct("id", "mark", "at")
    seen = stretches.select(
        "*",
        F.lag("content").over(order).alias("before"),
        F.lag(position).over(order).alias("before_at"),
        F.lead("content").over(order).alias("after"),
        F.first("content").over(everything).alias("least"),
        F.last("content").over(everything).alias("most"),
        F.count(F.lit(1)).over(everything).alias("rows"),
    ).where("rows > 1 or known")
    again = F.col("before").eqNullSafe(F.col("content"))
    gone = (again & (F.col("before_at") != position)) if spare_first else (again | F.col("after").eqNullSafe(F.col("content")))
    gone = gone | F.col("known")
    look = ~again & (F.col("least") != F.col("most"))
    entry = F.struct("at", "count", "anchor", F.col("rows").cast("int").alias("rows"), gone.alias("gone"), look.alias("look"))
    settled = seen.where(gone | look).groupBy(F.col("id").alias("_id"), F.col("mark").alias("_mark")).agg(F.collect_list(entry).alias("settled"))
    same = (F.col("id") == F.col("_id")) & (F.col("mark") == F.col("_mark"))
    joined = texts.join(settled.hint("merge"), same, "left").drop("_id", "_mark")

    schema = "anchor long, rows int, id long, mark int, at int, piece binary"
    pieces = map_texts(joined, "text", schema, _pieces(unit))
    dealt = block_pairs(pieces, "rows", ["id", "mark", "at"], CONTENTS_AT_ONCE).drop("block")
    dealt = by_group(dealt, "anchor", "block_a", "block_b")
    found = dealt.mapInArrow(_search(unit.window, index), "id long, mark int, at int, count int")
    found = found.groupBy(F.col("id").alias("_id"), F.col("mark").alias("_mark")).agg(F.collect_list(F.struct("at", "count")).alias("found"))
    doc_id = F.when(F.col("id") != _FIRST_ID, F.col("id")).alias("doc_id")
    return joined.join(found, same, "left").select(doc_id, "text", "settled", "found")


def removed_items(rows: pa.RecordBatch, bounds: np.ndarray, window: int) -> np.ndarray:
    """Mask over a buffer's items: those covered by a window to remove."""
    change = np.zeros(int(bounds[-1]) + 1, dtype=np.int64)
    for column in (2, 3):
        owner, f = _struct_columns(rows.column(column))
        if len(owner):
            gone = f["gone"].astype(bool) if "gone" in f else np.ones(len(owner), dtype=bool)
            begin = bounds[owner[gone]] + f["at"][gone]
            np.add.at(change, begin, 1)
            np.add.at(change, begin + f["count"][gone] + window - 1, -1)
    return np.cumsum(change[:-1]) > 0
