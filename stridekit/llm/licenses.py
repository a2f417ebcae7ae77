"""Find licence names and notices in texts by an exact set-similarity join.

A template is a paragraph of a licence notice. Its distinct words are put in order of their
frequency over the whole corpus, rarest first. A block of as many words as the paragraph has
qualifies if it holds at least 0.8 of the paragraph's distinct words. Three filters come before any block is
counted, and none can lose one:

* length: the text has enough words, and enough different words of the notice;
* prefix: a qualifying block has one of the rarest words, as it can lack only a fifth;
* position: the block lies where such a rare word stands within reach.

Licence names such as "MIT License" are templates whose words must all stand, in order.
"""

from __future__ import annotations

import math
import re
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import map_texts
from stridekit.llm.text_arrays import LETTER_OR_DIGIT, find_words, hash_text, word_hashes
from stridekit.sources.tables import read_table

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICE_FILE = "licence_notices.txt"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_notices(table: str | None = None) -> list[tuple[str, str]]:
    """``words, label`` of every paragraph in a table of licence notices, given as text: a line
    ``[label]``, then the notice in paragraphs with blank lines between them. By default the
    notices that come with the library. A paragraph may stand under several labels."""
    if table is None:
        table = files("stridekit.llm").joinpath(NOTICE_FILE).read_text(encoding="utf-8")
    found, label = [], ""
    for part in re.split(r"\n\s*\n|^(\[[^\]\n]+\])\s*$", table, flags=re.MULTILINE):
        if part and part.startswith("["):
            label = part[1:-1]
        elif part and (words := re.findall(WORD, part.lower())):
            found.append((" ".join(words), label))
    return found


def _token_numbers(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """For each word its number in the sorted vocabulary, or -1."""
    at = np.searchsorted(vocabulary, hashes)
    at[at == len(vocabulary)] = 0
    return np.where(vocabulary[at] == hashes, at, -1)


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each vocabulary word occurs in the corpus (as many rows as words)."""

    def start():
        def step(rows, texts):
            numbers = _token_numbers(word_hashes(texts, find_words(texts, LETTER_OR_DIGIT), lower=True), vocabulary)
            counts = np.bincount(numbers[numbers >= 0], minlength=len(vocabulary))
            seen = np.flatnonzero(counts)
            return [seen.astype(np.int32), counts[seen].astype(np.int64)]

        return step

    counts = np.zeros(len(vocabulary), dtype=np.int64)
    found = map_texts(docs.select("text"), "text", "word int, n long", start)
    for word, n in found.groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts


class _Notice(NamedTuple):
    """A paragraph of a notice: its distinct words and the rarest ones, of which every block that qualifies has one."""

    members: np.ndarray
    prefix: np.ndarray
    length: int
    needed: int
    label: str


def _best_block(numbers: np.ndarray, notice: _Notice) -> tuple[int, int]:
    """The most distinct words of the notice in any block of its length, and where that block begins."""
    inside = np.flatnonzero(np.isin(numbers, notice.members))
    rare = inside[np.isin(numbers[inside], notice.prefix)]
    best = 0, 0
    # The blocks that begin at a word of the notice are enough: moving a block's start on to
    # the next such word loses none of its words.
    ends = np.searchsorted(inside, inside + notice.length)
    near = np.searchsorted(rare, inside)
    reached = np.append(rare, np.iinfo(np.int64).max)[near] < inside + notice.length
    for i in np.flatnonzero(reached & (ends - np.arange(len(inside)) >= notice.needed)):
        n = len(np.unique(numbers[inside[i : ends[i]]]))
        if n > best[0]:
            best = n, int(inside[i])
    return best


def _notices_in(numbers: np.ndarray, notices: list[_Notice], size: int) -> tuple[set[str], float]:
    """Labels of the notices that a text holds and the best containment.

    Licences share wording. Where blocks of several licences overlap by more than half of the
    shorter one, the label is that of the block with the most words found, then of the one
    that holds the larger share of its notice.
    """
    present = np.zeros(size + 1, dtype=bool)
    present[numbers] = True  # words of no notice are -1 and mark the last place
    found = []
    for notice in notices:
        if present[notice.prefix].any() and present[notice.members].sum() >= notice.needed:
            n, start = _best_block(numbers, notice)
            if n >= notice.needed:
                found.append((n, n / len(notice.members), start, start + notice.length, notice.label))
    taken: list[tuple] = []
    for block in sorted(found, reverse=True):
        _, _, start, end, label = block
        clash = (t for t in taken if t[4] != label and 2 * (min(end, t[3]) - max(start, t[2])) > min(end - start, t[3] - t[2]))
        if next(clash, None) is None:
            taken.append(block)
    return {t[4] for t in taken}, max((t[1] for t in taken), default=0.0)


def license_scan(docs: DataFrame, names: dict[str, str] = NAMES, notices: list[tuple[str, str]] | None = None, containment: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``; other columns are ignored).

    ``n_words`` counts the words, ``n_base`` the places where a licence name stands,
    ``first_word`` and ``last_word`` are the smallest and largest start among them (null if
    none), ``base_labels`` their labels, ``labels`` those with the notices' labels, and
    ``score`` the best containment found. Null and empty texts give zeros and empty labels;
    a null id is kept; repeated rows are answered each. ``notices`` are ``words, label`` as
    ``read_notices`` gives them.
    """
    notices = read_notices() if notices is None else notices
    texts_of = [*names, *(text for text, _ in notices)]
    vocabulary = np.unique(np.array([hash_text(w) for t in texts_of for w in t.split()], dtype=np.uint64))
    counts = _word_counts(docs, vocabulary)
    number = {w: int(np.searchsorted(vocabulary, np.uint64(hash_text(w)))) for t in texts_of for w in t.split()}
    phrases = []
    for text, label in names.items():
        words = [number[w] for w in text.split()]
        phrases.append((words, min(range(len(words)), key=lambda i: counts[words[i]]), label))
    blocks = []
    for text, label in notices:
        members = sorted({number[w] for w in text.split()}, key=lambda w: (counts[w], w))
        needed = math.ceil(containment * len(members))
        blocks.append(_Notice(np.array(members), np.array(members[: len(members) - needed + 1]), len(text.split()), needed, label))

    def start():
        def step(rows, texts):
            words = find_words(texts, LETTER_OR_DIGIT)
            numbers = _token_numbers(word_hashes(texts, words, lower=True), vocabulary)
            n = len(texts)
            doc = np.repeat(np.arange(n), np.diff(words.first))
            n_base = np.zeros(n, np.int64)
            first_word = np.full(n, np.iinfo(np.int64).max)
            last_word = np.full(n, -1, np.int64)
            base, labels = [set() for _ in range(n)], [set() for _ in range(n)]
            score = np.zeros(n)
            for phrase, rarest, label in phrases:
                at = np.flatnonzero(numbers == phrase[rarest]) - rarest
                at = at[(at >= 0) & (at + len(phrase) <= len(numbers))]
                for i, word in enumerate(phrase):
                    at = at[numbers[at + i] == word]
                at = at[doc[at] == doc[at + len(phrase) - 1]]
                np.add.at(n_base, doc[at], 1)
                np.minimum.at(first_word, doc[at], at - words.first[doc[at]])
                np.maximum.at(last_word, doc[at], at - words.first[doc[at]])
                for d in np.unique(doc[at]):
                    base[d].add(label)
                    score[d] = 1.0
            rare_words = np.unique(np.concatenate([b.prefix for b in blocks])) if blocks else np.empty(0, np.int64)
            for d in np.unique(doc[np.isin(numbers, rare_words)]):
                own = numbers[words.first[d] : words.first[d + 1]]
                labels[d], contained = _notices_in(own, blocks, len(vocabulary))
                score[d] = max(score[d], contained)
            none = n_base == 0
            return [
                rows.column(0),
                np.diff(words.first).astype(np.int64),
                n_base,
                pa.array(first_word, mask=none),
                pa.array(last_word, mask=none),
                pa.array([",".join(sorted(b)) for b in base], pa.string()),
                pa.array([",".join(sorted(b | m)) for b, m in zip(base, labels)], pa.string()),
                score,
            ]

        return step

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_texts(docs.select("doc_id", "text"), "text", schema, start)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices of every document."""
    return license_scan(read_table(spark, tables_dir, "documents"))
