"""Rank all documents for each of a set of queries by the words that they share.

A first pass over the documents counts in how many of them each query word stands. In the second
pass every task turns its documents into shards of posting lists and runs all queries on each:

1. Term at a time: the shortest lists of a query are added up into one accumulator per document.
2. Document at a time: the accumulators, in document order, then act as one list among the long
   ones, with their largest sum as its bound. Only lists that together can still reach the
   query's best results name candidates; the others are skipped through to these candidates, and
   a candidate is dropped as soon as the bounds of the lists left cannot lift it high enough.

A task keeps its best results from shard to shard, so later shards skip more, and hands on ``k``
rows per query. Queries are dealt into blocks of bounded size, which are broadcast one by one.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.llm.tables import map_texts, store
from stridekit.llm.text_arrays import LETTER_OR_DIGIT, as_long, find_words, text_buffers, word_hashes
from stridekit.sources.tables import read_table

QUERY_TERMS_AT_ONCE = 200_000
SHARD_POSTINGS = 2_000_000
SHARD_DOCUMENTS = 1 << 16
FIRST_STRIP = 2048


def _query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term``: the distinct hashed words of every query."""

    def start():
        def step(rows, texts):
            words = find_words(texts, LETTER_OR_DIGIT)
            owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
            return [rows.column(0).take(pa.array(owner)), as_long(word_hashes(texts, words, lower=True))]

        return step

    kind = dict(queries.dtypes)["item_id"]
    rows = queries.where("item_id is not null").select("item_id", "text")
    return map_texts(rows, "text", f"item_id {kind}, term long", start).distinct()


def _postings(column: pa.Array, vocabulary: np.ndarray):
    """For each buffer of texts: number of words by text, then text, word number and count for
    every vocabulary word in it."""
    for texts in text_buffers(column):
        words = find_words(texts, LETTER_OR_DIGIT)
        hashes = word_hashes(texts, words, lower=True)
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[at] == hashes)
        sizes = np.diff(words.first)
        doc = np.repeat(np.arange(len(texts)), sizes)[known]
        pairs, counts = np.unique(doc * len(vocabulary) + at[known], return_counts=True)
        yield texts.first_row, sizes, pairs // len(vocabulary), pairs % len(vocabulary), counts


def _count_terms(vocabulary):
    """Documents with each vocabulary word, then all documents with a word and all their words."""

    def run(batches):
        words = vocabulary.value
        counts = np.zeros(len(words) + 2, dtype=np.int64)
        for batch in batches:
            for _, sizes, _, term, _ in _postings(batch.column(0), words):
                counts[:-2] += np.bincount(term, minlength=len(words))
                counts[-2:] += np.count_nonzero(sizes), sizes.sum()
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["place", "n"])

    return run


class Shard:
    """Posting lists of some documents: for each term its documents, in order, and their scores."""

    def __init__(self, n_docs: int, doc: np.ndarray, term: np.ndarray, score: np.ndarray, n_terms: int):
        order = np.argsort(term, kind="stable")
        self.n_docs, self.doc, self.score = n_docs, doc[order], score[order]
        self.first = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.bound = np.zeros(n_terms, dtype=np.int64)
        np.maximum.at(self.bound, term, score)

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores among which are all of the ``k`` best that score ``floor`` or more."""
        terms = terms[self.first[terms + 1] > self.first[terms]]
        sizes = self.first[terms + 1] - self.first[terms]
        terms = terms[np.argsort(sizes, kind="stable")]
        n_short = int(np.searchsorted(np.cumsum(np.sort(sizes)), max(FIRST_STRIP, self.n_docs // 8), side="right"))
        lists = [(self.doc[a:b], self.score[a:b], bound) for a, b, bound in zip(self.first[terms], self.first[terms + 1], self.bound[terms].tolist())]
        if n_short:
            doc, score = _add_up(lists[:n_short])
            lists[:n_short] = [(doc, score, int(score.max()))]
        lists.sort(key=lambda x: x[2])
        reach = np.cumsum([0] + [x[2] for x in lists])  # what the lists before each can add
        found_docs, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        begin, width = 0, FIRST_STRIP
        while begin < self.n_docs:
            end = begin + width
            # Documents that stand only in the lists below ``named`` cannot reach the floor.
            named = int(np.searchsorted(reach, floor, side="left")) - 1
            if named >= len(lists):
                break
            doc, score = _add_up([_strip(x, begin, end) for x in lists[named:]])
            for i in range(named - 1, -1, -1):
                hopeful = score + reach[i + 1] >= floor
                doc, score = doc[hopeful], score[hopeful]
                if not len(doc):
                    break
                docs, scores, _ = lists[i]
                at = np.minimum(np.searchsorted(docs, doc), len(docs) - 1)
                score = score + np.where(docs[at] == doc, scores[at], 0)
            good = score >= floor
            found_docs.append(doc[good])
            found.append(score[good])
            scores = np.concatenate(found)
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            begin, width = end, 2 * width
        docs, scores = np.concatenate(found_docs), np.concatenate(found)
        return docs[scores >= floor], scores[scores >= floor]


def _strip(postings: tuple, begin: int, end: int) -> tuple:
    a, b = np.searchsorted(postings[0], (begin, end))
    return postings[0][a:b], postings[1][a:b]


def _add_up(lists: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """One list with the summed scores of several."""
    doc, score = (np.concatenate([x[i] for x in lists]) for i in (0, 1))
    order = np.argsort(doc, kind="stable")
    doc, score = doc[order], score[order]
    opens = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])[: len(doc)])
    return doc[opens], np.add.reduceat(score, opens) if len(opens) else score


def _search(packed, k: int, item_type: pa.DataType, shard_documents: int):
    def run(batches):
        vocabulary, weights, items, bounds, terms, n_docs, n_words = packed.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        ids, lengths, parts, held, count = [], [], [], 0, 0

        def search_shard():
            doc_ids, n = np.concatenate(ids), np.concatenate(lengths)
            doc, term, tf = (np.concatenate(x) for x in zip(*parts))
            m = 10 + 90 * n * n_docs // n_words
            shard = Shard(len(n), doc, term, weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc])), len(vocabulary))
            for i, (old_ids, old) in enumerate(best):
                floor = max(1, int(old[-1])) if len(old) == k else 1
                docs, scores = shard.best(terms[bounds[i] : bounds[i + 1]], k, floor)
                if len(docs):
                    all_ids, scores = np.append(old_ids, doc_ids[docs]), np.append(old, scores)
                    order = np.lexsort((all_ids, -scores))[:k]
                    best[i] = all_ids[order], scores[order]

        for batch in batches:
            for row, sizes, doc, term, tf in _postings(batch.column(1), vocabulary):
                ids.append(batch.column(0).slice(row, len(sizes)).to_numpy())
                lengths.append(sizes)
                parts.append((doc + count, term, tf))
                count += len(sizes)
                held += len(doc)
                if held >= SHARD_POSTINGS or count >= shard_documents:
                    search_shard()
                    ids, lengths, parts, held, count = [], [], [], 0, 0
        if count:
            search_shard()
        owner = [i for i, (x, _) in zip(items, best) for _ in x]
        found = [np.concatenate([b[j] for b in best]) for j in (0, 1)] if best else [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(owner, item_type), *(pa.array(x, pa.int64()) for x in found)], ["item_id", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, pairs: DataFrame, k: int, shard_documents: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    schema = f"item_id {dict(pairs.dtypes)['item_id']}, doc_id long, score long"
    rows = pairs.orderBy("item_id").toArrow()
    if not len(rows):
        return docs.sparkSession.createDataFrame([], schema)
    hashes = rows["term"].to_numpy().view(np.uint64)
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    counted = docs.select("text").mapInArrow(_count_terms(context.broadcast(vocabulary)), "place long, n long")
    counts = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for place, n in counted.groupBy("place").agg(F.sum("n")).collect():
        counts[place] = n
    n_docs, n_words = int(counts[-2]), int(counts[-1])
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in counts[:-2].tolist()], dtype=np.int64)
    items = rows["item_id"].to_pylist()
    opens = [i for i in range(len(items)) if i == 0 or items[i] != items[i - 1]]
    packed = context.broadcast((vocabulary, weights, [items[i] for i in opens], [*opens, len(items)], terms, n_docs, max(n_words, 1)))
    return docs.mapInArrow(_search(packed, k, rows.schema.field("item_id").type, shard_documents), schema)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` highest-scoring documents of every query.

    ``docs`` has ``doc_id, text`` and ``queries`` ``item_id, text``; other columns are ignored and
    ``doc_id`` must be an integer. With N documents that hold a word, L words in them, df
    documents with a word w and n words in a document, a document scores the sum of
    ``floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 8m))`` over the distinct words
    that it shares with the query, where m = 10 + 90nN div L. Equal scores rank by ``doc_id``.

    Only scores above 0 count, so a query without words (null, empty) or without any match has
    no row. Rows with a null id are left out. Rows that repeat a document are ranked each; rows
    that repeat an ``item_id`` are one query with the words of all.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pairs = store(_query_terms(queries), "query-terms")
    blocks = max(1, -(-pairs.count() // QUERY_TERMS_AT_ONCE))
    dealt = [pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b) for b in range(blocks)]
    found = reduce(DataFrame.union, [_search_block(texts, part, k, shard_documents) for part in dealt])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
