"""Identify a text's language in two steps: its language family, then the language in it.

Both steps use one-versus-one linear support vector machines on the shares of hashed
four-byte pieces in the whole text. A linear score is a sum of weights over the pieces, so a
text of any length is scored in one pass with one table row per piece. The models are fitted
on the driver from a bounded sample (``per_language`` texts of each language).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import labelled_sample, map_texts
from stridekit.llm.text_arrays import LOWER_ASCII, Texts, text_buffers
from stridekit.sources.tables import read_table

BUCKETS = 1 << 14
PIECE = 4
FAMILIES = {
    "germanic": "de en nl sv da no nb nn is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru pl cs sk uk be bg sr hr sl mk bs",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky",
    "semitic": "ar he",
    "indo-aryan": "hi ur bn mr ne",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def family(language: str) -> str:
    """The family of a language code; an unknown code is a family of its own."""
    return _FAMILY_OF.get(language, language)


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every piece, and where each text's pieces begin and end."""
    data = LOWER_ASCII[texts.data].astype(np.uint32)
    n = max(0, len(data) - PIECE + 1)
    code = np.zeros(n, dtype=np.uint32)
    for i in range(PIECE):
        code = (code << np.uint32(8)) | data[i : i + n]
    code *= np.uint32(2654435761)
    starts = np.minimum(texts.offsets[:-1], n)
    return code >> np.uint32(18), starts, np.maximum(starts, np.minimum(texts.offsets[1:] - PIECE + 1, n))


def _features(texts: Sequence[str]) -> np.ndarray:
    """One row of piece shares per text."""
    out = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for buffer in text_buffers(pa.array(texts, pa.string())):
        pieces, starts, ends = _pieces(buffer)
        for i, (a, b) in enumerate(zip(starts, ends)):
            if b > a:
                out[buffer.first_row + i] = np.bincount(pieces[a:b], minlength=BUCKETS) / (b - a)
    return out


def fit_svm(x: np.ndarray, positive: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by accelerated descent.

    Classes count alike whatever their size. Returns weights and offset.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    middle = share @ x
    scale = np.float32(1 / np.sqrt(share @ np.square(x - middle).sum(axis=1) + 1e-12))
    weights = np.zeros(x.shape[1], dtype=np.float32)
    offset, ahead, ahead_offset = np.float32(0), weights.copy(), np.float32(0)
    rate = np.float32(0.2)
    for step in range(steps):
        short = np.maximum(0, 1 - y * ((x @ ahead - middle @ ahead) * scale + ahead_offset))
        pull = share * short * y * 2
        new = ahead + rate * (scale * (pull @ x - pull.sum() * middle) - penalty * ahead)
        new_offset = ahead_offset + rate * pull.sum()
        push = np.float32(step / (step + 3))
        ahead, ahead_offset = new + push * (new - weights), new_offset + push * (new_offset - offset)
        weights, offset = new, new_offset
    return weights * scale, float(offset - scale * (middle @ weights))


class LanguageModel:
    """Pairwise machines between families and, within each family, between its languages."""

    def __init__(self, texts: Sequence[str], languages: Sequence[str]):
        known = np.array(languages, dtype=object)
        self.families: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            self.families.setdefault(family(language), []).append(language)
        group = np.array([family(x) for x in languages], dtype=object)
        x = _features(texts)
        self.family_pairs = list(combinations(sorted(self.families), 2))
        self.language_pairs = [p for f in sorted(self.families) for p in combinations(self.families[f], 2)]
        fitted = []
        for labels, pairs in ((group, self.family_pairs), (known, self.language_pairs)):
            for a, b in pairs:
                rows = (labels == a) | (labels == b)
                fitted.append(fit_svm(x[rows], labels[rows] == a))
        self.weights = np.array([w for w, _ in fitted], dtype=np.float32).reshape(len(fitted), BUCKETS)
        self.offsets = np.array([b for _, b in fitted])

    def margins(self, texts: Texts) -> np.ndarray:
        """One row per text, one column per pair; positive speaks for the pair's first."""
        pieces, starts, ends = _pieces(texts)
        out = np.empty((len(texts), len(self.weights)))
        for k, weights in enumerate(self.weights):
            sums = np.append(0.0, np.cumsum(weights[pieces], dtype=np.float64))
            out[:, k] = (sums[ends] - sums[starts]) / np.maximum(1, ends - starts) + self.offsets[k]
        return out

    @staticmethod
    def _winner(names: list[str], pairs: list[tuple[str, str]], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the name with the most won pairs (ties: larger margins), and its certainty."""
        votes = np.zeros((len(margins), len(names)))
        for (a, b), m in zip(pairs, margins.T):
            votes[:, names.index(a)] += (m > 0) + 1e-3 * np.tanh(m)
            votes[:, names.index(b)] += (m <= 0) - 1e-3 * np.tanh(m)
        best = votes.argmax(axis=1)
        sure = np.ones(len(margins))
        for (a, b), m in zip(pairs, margins.T):
            side = np.where(best == names.index(a), m, np.where(best == names.index(b), -m, np.inf))
            sure = np.minimum(sure, 1 / (1 + np.exp(-3 * np.clip(side, -10, 10))))
        return best, sure

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Language and certainty (0 to 1) of each text."""
        margins = self.margins(texts)
        split = len(self.family_pairs)
        names = sorted(self.families)
        group, sure = self._winner(names, self.family_pairs, margins[:, :split])
        language = np.empty(len(texts), dtype=object)
        for i, name in enumerate(names):
            rows = np.flatnonzero(group == i)
            own = self.families[name]
            columns = [split + k for k, p in enumerate(self.language_pairs) if p[0] in own]
            best, within = self._winner(own, [self.language_pairs[k - split] for k in columns], margins[np.ix_(rows, columns)])
            language[rows] = np.array(own, dtype=object)[best]
            sure[rows] *= within
        return language, sure


def _has_letter(texts: Texts) -> np.ndarray:
    letters = np.append(0, np.cumsum(_ASCII_LETTER[texts.data]))
    found = letters[texts.offsets[1:]] > letters[texts.offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in bytes(texts.data[texts.offsets[i] : texts.offsets[i + 1]]).decode("utf-8", "replace"))
    return found


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 400) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    ``labelled`` (``doc_id, lang``) names the rows to learn from; null languages are passed
    over. A null text, one without a letter, or any text when nothing could be learned gives
    ``und`` with score 0. Repeated rows are answered each; other columns are ignored.
    """
    sample = labelled_sample(docs, labelled, "lang", per_language)
    model = LanguageModel([r[2] for r in sample], [r[1] for r in sample]) if sample else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def step(rows, texts):
            known = _has_letter(texts) if model else np.zeros(len(texts), dtype=bool)
            language, sure = model.predict(texts) if model else (np.full(len(texts), "und", dtype=object), np.zeros(len(texts)))
            return [rows.column(0), pa.array(np.where(known, language, "und"), pa.string()), np.where(known, sure, 0.0)]

        return step

    kind = dict(docs.dtypes)["doc_id"]
    return map_texts(docs.select("doc_id", "text"), "text", f"doc_id {kind}, lang_pred string, score double", start)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the
    documents that were never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    found = identify_languages(docs, docs.where(third != 1).select("doc_id", "lang"))
    return found.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")
