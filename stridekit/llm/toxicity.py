"""Score texts for toxicity with a bidirectional gated recurrent network in numpy.

Each word enters the network as a learned vector of the whole word and one of its most telling
piece of four characters, beside counted scores of the word and its pieces. Gated recurrent
units read a window of words in both directions, attention pools their states, and
a logistic unit gives the window's score. Windows of 32 words overlap by half and cover the
whole text; a text is as toxic as its worst window.

One task fits the model to a bounded sample (``per_class`` texts with each label). The
vectors are trained together with the network. While it trains, each half of the sample has scores
counted on the other half, so the network sees scores of texts they were not counted on;
afterwards they are counted on all. A toxic text need not be toxic everywhere, so training goes
over the window of each text that scores highest at the time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stridekit.llm.tables import fit_in_task, map_texts
from stridekit.llm.text_arrays import LETTER_OR_DIGIT, LOWER_ASCII, Texts, find_words, text_buffers, word_hashes
from stridekit.sources.tables import read_table

WINDOW, STRIDE = 32, 16
STATES = 8
COUNTED = 3
VECTOR = 2
INPUTS = COUNTED + 2 * VECTOR + 1
BUCKETS = 1 << 18
PIECE = 4
VECTOR_RATE = 1.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _buckets(texts: Texts):
    """Words with their buckets, and the piece buckets of every byte position."""
    words = find_words(texts, LETTER_OR_DIGIT)
    whole = (word_hashes(texts, words, lower=True) >> np.uint64(46)).astype(np.int64)
    data = np.append(LOWER_ASCII[texts.data], np.zeros(PIECE, np.uint8)).astype(np.uint32)
    code = np.zeros(len(texts.data), dtype=np.uint32)
    for i in range(PIECE):
        code = (code << np.uint32(8)) | data[i : i + len(code)]
    return words, whole, (code * np.uint32(2654435761)) >> np.uint32(14)


class ToxicityModel:
    """Scores and vectors of words and pieces and the network's weights; small enough to send to every task."""

    def __init__(self, texts: Sequence[str], toxic: Sequence[int], seed: int = 7):
        toxic = np.array(toxic, dtype=bool)
        self.scores = self._scores(texts, toxic)
        self.vectors = np.zeros((2, BUCKETS, VECTOR), np.float32)
        rng = np.random.default_rng(seed)
        self.weights = {}
        for side in ("ahead", "back"):
            self.weights[f"{side}_in"] = rng.normal(0, 0.3, (3 * STATES, INPUTS))
            self.weights[f"{side}_state"] = rng.normal(0, 0.3, (3 * STATES, STATES))
            self.weights[f"{side}_bias"] = np.zeros((3 * STATES, 1))
        self.weights["attend"] = rng.normal(0, 0.3, (1, 2 * STATES))
        self.weights["out"] = rng.normal(0, 0.3, (1, 2 * STATES))
        self.weights["out_bias"] = np.zeros((1, 1))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.slope, self.shift = 1.0, 0.0
        self._train(texts, toxic, rng)

    @staticmethod
    def _scores(texts: Sequence[str], toxic: np.ndarray) -> np.ndarray:
        """Log ratio of the shares of toxic and of other texts that hold a word or piece."""
        counts = np.zeros((2, 2, BUCKETS))
        for buffer in text_buffers(pa.array(texts, pa.string())):
            words, whole, pieces = _buckets(buffer)
            for i in range(len(buffer)):
                label = int(toxic[buffer.first_row + i])
                counts[0, label, np.unique(whole[words.first[i] : words.first[i + 1]])] += 1
                counts[1, label, np.unique(pieces[buffer.offsets[i] : buffer.offsets[i + 1]])] += 1
        n = np.array([max(1, (~toxic).sum()), max(1, toxic.sum())], dtype=float)
        even = 4 * n / n.sum()  # holds back words seen only a few times
        rate = (counts + even[None, :, None]) / n[None, :, None]
        return np.log(rate[:, 1] / rate[:, 0]).astype(np.float32)

    @staticmethod
    def _read(texts: Texts, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counted scores and the buckets (of the word and its most telling piece), a column per
        word, and where each text's words begin."""
        words, whole, pieces = _buckets(texts)
        if not len(words.starts):
            return np.zeros((COUNTED, 0), np.float32), np.zeros((2, 0), np.int64), words.first
        piece = scores[1][pieces]
        # Pieces count from each place where all of a piece lies in the word; a shorter word
        # has one, which then includes what follows it.
        last = np.maximum(words.starts + 1, words.ends - PIECE + 1)
        bounds = np.stack([words.starts, np.minimum(last, len(piece) - 1)], axis=1).ravel()
        ranked = ((piece * 2**20).astype(np.int64) << 18) | pieces.astype(np.int64)
        telling = np.maximum.reduceat(ranked, bounds)[::2] & (BUCKETS - 1)
        sums = np.append(0.0, np.cumsum(piece, dtype=np.float64))
        mean = (sums[last] - sums[words.starts]) / (last - words.starts)
        short = words.ends - words.starts < PIECE
        telling[short] = 0
        counted = np.stack([scores[0][whole], np.where(short, 0, scores[1][telling]), np.where(short, 0, mean)])
        return counted.astype(np.float32), np.stack([whole, telling]), words.first

    def _inputs(self, counted: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """All inputs, a column per word; the last is 1 and tells words from padding."""
        learned = [self.vectors[k][buckets[k]].T for k in (0, 1)]
        return np.concatenate([counted, *learned, np.ones((1, counted.shape[1]), np.float32)])

    @staticmethod
    def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and number of words of every window; each text has at least one."""
        n_words = np.diff(first)
        per_text = np.maximum(1, -(-(n_words - WINDOW) // STRIDE) + 1)
        text = np.repeat(np.arange(len(n_words)), per_text)
        number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        start = first[:-1][text] + number * STRIDE
        return text, start, np.minimum(WINDOW, first[1:][text] - start)

    @staticmethod
    def _gather(inputs: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Inputs as (word in window, input, window); places past a text's end are zero."""
        padded = np.concatenate([inputs, np.zeros((len(inputs), 1), inputs.dtype)], axis=1)
        step = np.arange(WINDOW)[:, None]
        at = np.where(step < size, start + step, inputs.shape[1])
        return padded[:, at].transpose(1, 0, 2)

    def _forward(self, x: np.ndarray, keep: bool = False):
        """Window logits; with ``keep`` also what the gradient needs."""
        w, n = self.weights, x.shape[2]
        states = np.empty((WINDOW, 2 * STATES, n), dtype=np.float32)
        kept = {}
        for side, order, rows in (("ahead", range(WINDOW), slice(0, STATES)), ("back", range(WINDOW - 1, -1, -1), slice(STATES, 2 * STATES))):
            h = np.zeros((STATES, n), dtype=np.float32)
            for t in order:
                a = w[f"{side}_in"] @ x[t] + w[f"{side}_bias"]
                b = w[f"{side}_state"] @ h
                gates = _sigmoid(a[: 2 * STATES] + b[: 2 * STATES])
                reset, update = gates[:STATES], gates[STATES:]
                new = np.tanh(a[2 * STATES :] + reset * b[2 * STATES :])
                if keep:
                    kept[side, t] = (h, reset, update, new, b[2 * STATES :])
                h = new + update * (h - new)
                states[t, rows] = h
        attention = np.einsum("s,tsn->tn", w["attend"][0], states)
        attention += np.log(x[:, INPUTS - 1] + np.float32(1e-6))  # padding gets no weight
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tsn->sn", attention, states)
        logits = (w["out"] @ pooled + w["out_bias"])[0]
        return (logits, states, attention, pooled, kept) if keep else logits

    def _gradient(self, x: np.ndarray, target: np.ndarray, share: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted logistic loss by going back through the windows; ``inputs`` is that of ``x``."""
        w = self.weights
        logits, states, attention, pooled, kept = self._forward(x, keep=True)
        d_logit = ((_sigmoid(logits) - target) * share)[None]
        out = {"out": d_logit @ pooled.T, "out_bias": d_logit.sum(axis=1, keepdims=True)}
        d_pooled = w["out"].T @ d_logit
        d_attention = np.einsum("sn,tsn->tn", d_pooled, states)
        d_attention = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_x = np.zeros_like(x)
        out["attend"] = np.einsum("tn,tsn->s", d_attention, states)[None]
        d_states = attention[:, None] * d_pooled[None] + d_attention[:, None] * w["attend"].T[None]
        for side, order, rows in (("ahead", range(WINDOW - 1, -1, -1), slice(0, STATES)), ("back", range(WINDOW), slice(STATES, 2 * STATES))):
            into, state, bias = (np.zeros_like(w[f"{side}_{k}"]) for k in ("in", "state", "bias"))
            d_h = np.zeros((STATES, x.shape[2]), dtype=np.float32)
            for t in order:
                h, reset, update, new, carried = kept[side, t]
                d_h = d_h + d_states[t, rows]
                d_new = d_h * (1 - update) * (1 - new * new)
                d_update = d_h * (h - new) * update * (1 - update)
                d_reset = d_new * carried * reset * (1 - reset)
                d_a = np.concatenate([d_reset, d_update, d_new])
                d_b = np.concatenate([d_reset, d_update, d_new * reset])
                into += d_a @ x[t].T
                d_x[t] += w[f"{side}_in"].T @ d_a
                bias += d_a.sum(axis=1, keepdims=True)
                state += d_b @ h.T
                d_h = d_h * update + w[f"{side}_state"].T @ d_b
            out |= {f"{side}_in": into, f"{side}_state": state, f"{side}_bias": bias}
        return out | {"inputs": d_x}

    def _train(self, texts: Sequence[str], toxic: np.ndarray, rng, epochs: int = 10, batch: int = 128, rate: float = 0.01) -> None:
        halves = [np.arange(k, len(texts), 2) for k in (0, 1)]
        read = []
        for own, other in (halves, halves[::-1]):
            scores = self._scores([texts[i] for i in other], toxic[other])
            buffers = text_buffers(pa.array([texts[i] for i in own], pa.string()))
            read += [(own[b.first_row : b.first_row + len(b)], *self._read(b, scores)) for b in buffers]
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())).astype(np.float32) * len(toxic)
        learned = slice(COUNTED, COUNTED + 2 * VECTOR)
        step = 0
        for epoch in range(epochs):
            windows, places, owners = [], [], []
            for rows, counted, buckets, first in read:
                text, start, size = self._windows(first)
                inputs = self._inputs(counted, buckets)
                rank = self._window_logits(inputs, start, size) if epoch else self._gather(counted[:2], start, size).max(axis=(0, 1))
                order = np.lexsort((-rank, text))
                best = order[np.searchsorted(text[order], np.arange(len(first) - 1))]
                windows.append(self._gather(inputs, start[best], size[best]))
                places.append(self._gather(buckets, start[best], size[best]))
                owners.append(rows)
            if not windows:
                return
            x, place, owner = np.concatenate(windows, axis=2), np.concatenate(places, axis=2), np.concatenate(owners)
            order = rng.permutation(len(owner))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                step += 1
                now, near = x[:, :, rows], place[:, :, rows]
                filled = now[:, -1:]
                now[:, learned] = filled * np.concatenate([self.vectors[k][near[:, k]].transpose(0, 2, 1) for k in (0, 1)], axis=1)
                found = self._gradient(now, toxic[owner[rows]].astype(np.float32), share[owner[rows]] / len(rows))
                slopes = (found.pop("inputs")[:, learned] * filled).transpose(0, 2, 1)
                for k in (0, 1):
                    np.add.at(self.vectors[k], near[:, k], -VECTOR_RATE * slopes[..., k * VECTOR : (k + 1) * VECTOR])
                for key, slope in found.items():
                    first_moment, second_moment = moments[key]
                    first_moment += 0.1 * (slope - first_moment)
                    second_moment += 0.01 * (slope * slope - second_moment)
                    fair = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[key] -= (rate * fair * first_moment / (np.sqrt(second_moment) + 1e-8)).astype(np.float32)
        logits = np.concatenate([self._logits(*r[1:]) for r in read])
        self._calibrate(logits, toxic[np.concatenate([r[0] for r in read])])

    def _calibrate(self, logits: np.ndarray, toxic: np.ndarray) -> None:
        """Put score 0.5 where the fewest texts of the sample fall on the wrong side."""
        order = np.argsort(logits, kind="stable")
        wrong = np.append(0, np.cumsum(np.where(toxic[order], 1, -1))) + (~toxic).sum()
        least = np.flatnonzero(wrong == wrong.min())
        cut = int(least[len(least) // 2])
        ordered = logits[order]
        low, high = ordered[max(0, cut - 1)], ordered[min(cut, len(ordered) - 1)]
        self.shift = float(-(low + high) / 2)

    def _window_logits(self, inputs: np.ndarray, start: np.ndarray, size: np.ndarray, at_once: int = 8192) -> np.ndarray:
        parts = [slice(i, i + at_once) for i in range(0, len(start), at_once)]
        return np.concatenate([self._forward(self._gather(inputs, start[p], size[p])) for p in parts])

    def _logits(self, counted: np.ndarray, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Largest window logit of each text."""
        text, start, size = self._windows(first)
        logits = self._window_logits(self._inputs(counted, buckets), start, size)
        return np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(first) - 1)))

    def score(self, texts: Texts) -> np.ndarray:
        return _sigmoid(self.slope * (self._logits(*self._read(texts, self.scores)).astype(np.float64) + self.shift))


def _fit(texts: list[str], toxic: list[int]) -> ToxicityModel | None:
    return ToxicityModel(texts, toxic) if len(set(toxic)) > 1 and len(texts) >= 4 else None


def with_toxicity(docs: DataFrame, labelled: DataFrame, name: str = "score", per_class: int = 3000, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (``doc_id, text``; all columns or those of ``keep``) with the score of each row, 0 to 1, as ``name``.

    ``labelled`` (``doc_id, toxic``) names the rows to learn from; null labels are passed
    over. Null and empty texts are scored as a window without words. Without examples of both
    labels nothing can be learned and every score is 0. Repeated rows are answered each.
    """
    keep = list(docs.columns if keep is None else keep)
    model = docs.sparkSession.sparkContext.broadcast(fit_in_task(docs, labelled, "toxic", per_class, _fit))

    def start():
        def step(rows, texts):
            return [*(rows.column(c) for c in keep), model.value.score(texts) if model.value else np.zeros(len(texts))]

        return step

    kept = docs.select(*{c: None for c in (*keep, "text")})
    schema = StructType([*(docs.schema[c] for c in keep), StructField(name, DoubleType())])
    return map_texts(kept, "text", schema, start)


def score_toxicity(docs: DataFrame, labelled: DataFrame, per_class: int = 3000) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, as ``with_toxicity`` gives them."""
    return with_toxicity(docs, labelled, per_class=per_class, keep=["doc_id"])


def _fifth() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def learning_rows(labels: DataFrame) -> DataFrame:
    """The label rows to learn from; a fifth of all ids is held out."""
    return labels.where(_fifth() != 0).select("doc_id", "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those never learned from."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), learning_rows(read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        F.coalesce(_fifth() == 0, F.lit(False)).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
