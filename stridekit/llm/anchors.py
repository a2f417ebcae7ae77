"""Cut sequences into stretches that share an anchor, so equal windows meet by a hash join.

The anchor of a window is its item run with the smallest hash (the first of equals). Equal
windows have equal anchors at the same place inside them, whatever surrounds them.
Neighbouring windows mostly share their anchor; such a stretch of windows is kept as one row
with the anchor's hash and a hash of everything that its windows cover. Windows that repeat
can then be looked for among the few rows with one anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stridekit.llm.text_arrays import mix

_LOW = np.uint64(0xFFFFFFFF)


class Stretches(NamedTuple):
    """Windows ``start`` .. ``start + count - 1`` of text ``text`` share the anchor ``anchor``."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in every run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[: len(values) - reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def find_stretches(run_hashes: np.ndarray, bounds: np.ndarray, window: int, run: int) -> Stretches:
    """``run_hashes`` has the hash of the ``run`` items from each position; text i holds the
    items ``bounds[i]`` .. ``bounds[i + 1]``."""
    none = np.empty(0, np.int64)
    n = int(bounds[-1]) - window + 1
    if n <= 0:
        return Stretches(none, none, none, none.astype(np.uint64))
    place = np.arange(len(run_hashes), dtype=np.uint64)
    least = _sliding_least((run_hashes & ~_LOW) | place, window - run + 1)[:n] & _LOW
    sizes = np.diff(bounds)
    # A window is whole if the text it starts in has `window` items left.
    whole = np.zeros(n + 1, dtype=np.int32)
    full = sizes >= window
    np.add.at(whole, bounds[:-1][full], 1)
    np.add.at(whole, bounds[1:][full] - window + 1, -1)
    inside = np.cumsum(whole[:-1]) > 0
    opens = inside.copy()
    opens[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    start = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= opens[1:] | ~inside[1:]
    count = np.flatnonzero(closes) - start + 1
    text = np.searchsorted(bounds, start, side="right") - 1
    return Stretches(text, start, count, mix(run_hashes[least[start].astype(np.int64)]))
