"""Groups of near-duplicate texts: an inverted join on MinHash coordinates, then exact checks.

1. Each text gets the set of its word shingles and a signature of 64 minima. Texts with the
   same set are one from here on.
2. The signatures are posted under their coordinate-value pairs. Two sets of similarity 0.8
   agree on about 51 coordinates and practically never on fewer than ``MIN_AGREED`` = 35
   (about one pair in a million at exactly 0.8). A pair that agrees so often shares one of a
   signature's 30 rarest values, so only that prefix is posted; values that occur once are
   skipped altogether.
3. Texts meeting under a value are compared by counting agreeing coordinates. What is kept is
   one link fewer than there are texts in each linked group, never all pairs.
4. Inside the groups so found, links are confirmed on the full shingle sets: first with the
   group's smallest text, then, for texts it doesn't match, with all others in blocks.
   Pairs that are already linked through others are skipped, which changes no group.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.components import connected_components
from stridekit.llm.tables import block_pairs, by_group, grouped_batches, in_groups, map_texts, store
from stridekit.llm.text_arrays import NOT_SPACE, Texts, as_long, find_words, mix, run_hashes, text_buffers, word_hashes
from stridekit.sources.tables import read_table

COORDINATES = 64
MIN_AGREED = 35
SIGNATURES_AT_ONCE = 4096
BLOCK = 128
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text of fewer than ``size`` words has
    the whole sequence as its one shingle, a text without words none."""
    words = find_words(texts, NOT_SPACE)
    hashes = word_hashes(texts, words, lower=True)
    runs = run_hashes(hashes, size)
    first = words.first.tolist()
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        else:
            sets.append(run_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 32-bit minima per non-empty set."""
    filled = [s for s in sets if len(s)]
    if not filled:
        return np.empty((0, COORDINATES), np.uint32)
    starts = np.cumsum([0] + [len(s) for s in filled[:-1]])
    joined = np.concatenate(filled)
    out = np.empty((len(filled), COORDINATES), np.uint32)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat(joined * factor, starts) >> np.uint64(32)
    return out


def _sign(size: int):
    def start():
        def step(rows, texts):
            sets = shingle_sets(texts, size)
            counts = np.array([len(s) for s in sets], dtype=np.int64)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            signed = signatures(sets)
            row = np.cumsum(counts > 0) - 1
            minima, brief = ([x[i].tobytes() if n else None for i, n in zip(row, counts)] for x in (signed, signed.astype(np.uint8)))
            return [rows.column(0), counts, pa.array(digests, pa.binary()), pa.array(minima, pa.binary()), pa.array(brief, pa.binary())]

        return step

    return start


def _postings(distinct: DataFrame) -> DataFrame:
    """``key, rep, brief, rows`` for the rarest shared values of every signature that can still
    agree with another one often enough. ``rows`` counts the signatures with that value."""

    def flat(batches):
        place = np.arange(COORDINATES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            if batch.num_rows:
                minima = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32).reshape(-1, COORDINATES)
                keys = mix(minima.astype(np.uint64) + place)
                ids = np.repeat(batch.column(0).to_numpy(), COORDINATES)
                yield pa.RecordBatch.from_arrays([as_long(keys.ravel()), pa.array(ids)], ["key", "rep"])

    values = distinct.select("rep", "minima").mapInArrow(flat, "key long, rep long")
    # A text has one row for each coordinate, so no value can fill more than a 64th of these rows.
    seen = in_groups(values, "key").groupBy(F.col("rep").alias("_rep")).agg(F.sort_array(F.collect_list(F.struct("rows", "key"))).alias("keys"))
    seen = seen.where(F.size("keys") >= MIN_AGREED).join(distinct.select("rep", "brief"), F.col("_rep") == F.col("rep"))
    prefix = F.slice("keys", 1, F.size("keys") - MIN_AGREED + 1)
    return seen.select("rep", "brief", F.explode(prefix).alias("k")).select("k.key", "rep", "brief", "k.rows")


def _candidate_links(batches):
    """Links that join up all texts of a block pair whose signatures agree often enough."""
    for table, bounds in grouped_batches(batches, ["key", "block_a", "block_b"]):
        ids = table["rep"].to_numpy()
        # One byte of each minimum will do here: pairs that agree by chance fail the exact check.
        minima = np.frombuffer(b"".join(table["brief"].to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)
        left, right = [], []
        for a, b in zip(bounds[:-1], bounds[1:]):
            waiting = np.arange(a, b)
            while len(waiting) > 1:
                reached, waiting = [waiting[0]], waiting[1:]
                while reached and len(waiting):
                    at = reached.pop()
                    agrees = (minima[waiting] == minima[at]).sum(axis=1) >= MIN_AGREED
                    found = waiting[agrees]
                    waiting = waiting[~agrees]
                    reached.extend(found)
                    left.extend([ids[at]] * len(found))
                    right.extend(ids[found])
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _all_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    return [s for texts in text_buffers(column) for s in shingle_sets(texts, size)]


def _with_leader(size: int, percent: int):
    def check(batches):
        for batch in batches:
            own, lead = (_all_sets(batch.column(i), size) for i in (2, 3))
            linked = [_similar(x, y, percent) for x, y in zip(own, lead)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], ["grp", "rep", "linked"])

    return check


def _deal_rest(members: DataFrame, checked: DataFrame) -> DataFrame:
    """Bring every text that its group's leader doesn't match together with all texts of the
    group, in blocks: a group of n texts with r such ones makes about r * n / BLOCK rows."""
    sizes = checked.groupBy(F.col("grp").alias("_open")).agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("linked")).alias("r"))
    rest = checked.join(sizes.where("r > 0"), F.col("grp") == F.col("_open"))
    rest = rest.select(F.col("grp").alias("_grp"), F.col("rep").alias("_rep"), "linked", "n", "r")
    rows = members.join(rest, (F.col("grp") == F.col("_grp")) & (F.col("rep") == F.col("_rep")))
    blocks = {c: F.ceil(F.col(c) / F.lit(BLOCK)).cast("int") for c in "nr"}
    own = {c: F.pmod(F.xxhash64("rep", F.lit(7)), n).cast("int") for c, n in blocks.items()}
    every = {c: F.explode(F.sequence(F.lit(0), n - 1)) for c, n in blocks.items()}
    columns = ["grp", "rep", "text", "linked"]
    asked = rows.select(*columns, F.lit(False).alias("asks"), own["n"].alias("block_a"), every["r"].alias("block_b"))
    asking = rows.where("not linked").select(*columns, F.lit(True).alias("asks"), every["n"].alias("block_a"), own["r"].alias("block_b"))
    return by_group(asked.union(asking), "grp", "block_a", "block_b")


def _confirm_blocks(size: int, percent: int):
    def check(batches):
        for table, bounds in grouped_batches(batches, ["grp", "block_a", "block_b"], rows=2_000):
            ids, linked, asks = (table[c].to_pylist() for c in ("rep", "linked", "asks"))
            sets = _all_sets(table["text"], size)
            left, right = [], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                # Texts that match the leader are in one group already.
                label = {ids[i]: None if linked[i] else ids[i] for i in range(a, b)}
                asked = [j for j in range(a, b) if not asks[j]]
                for i in (i for i in range(a, b) if asks[i]):
                    for j in asked:
                        old, new = label[ids[i]], label[ids[j]]
                        if old != new and _similar(sets[i], sets[j], percent):
                            left.append(ids[i])
                            right.append(ids[j])
                            label = {k: new if v == old else v for k, v in label.items()}
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return check


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Two texts are linked if they share at least ``percent`` % of the shingles that either
    has. ``component_id`` is the smallest ``doc_id`` reachable by links and ``kept`` marks the
    document that bears it. Texts without words (null, empty, white space) link with nothing.
    Rows that repeat an id are one document for linking and answered each; a null id gets a
    null component and is kept. Other columns are ignored. ``doc_id`` must be an integer.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, digest binary, minima binary, brief binary"
    signed = store(map_texts(ids, "text", schema, _sign(shingle_words)), "signatures")
    sets = signed.where("doc_id is not null and digest is not null")
    distinct = store(sets.groupBy("digest", "minima", "brief").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("n")), "distinct")

    postings = block_pairs(_postings(distinct), "rows", ["rep"], SIGNATURES_AT_ONCE).drop("block")
    candidates = by_group(postings, "key", "block_a", "block_b")
    grouped = store(connected_components(candidates.mapInArrow(_candidate_links, "a long, b long"), "a", "b"), "groups")

    texts = grouped.hint("merge").join(ids, F.col("vertex") == F.col("doc_id"))
    members = store(texts.select(F.col("component").alias("grp"), F.col("vertex").alias("rep"), "text"), "members")
    leaders = members.where("rep = grp").select(F.col("grp").alias("_grp"), F.col("text").alias("lead"))
    with_leader = members.join(leaders.hint("merge"), F.col("grp") == F.col("_grp")).select("grp", "rep", "text", "lead")
    checked = store(with_leader.mapInArrow(_with_leader(shingle_words, percent), "grp long, rep long, linked boolean"), "checked")
    checked = checked.groupBy("grp", "rep").agg(F.max("linked").alias("linked"))
    confirmed = _deal_rest(members, checked).mapInArrow(_confirm_blocks(shingle_words, percent), "a long, b long")
    # Several rows with one id are one vertex: their sets are linked through it.
    same_id = sets.join(distinct.select(F.col("digest").alias("_digest"), "rep"), F.col("digest") == F.col("_digest"))
    copies = same_id.where("doc_id <> rep").select(F.col("rep").alias("a"), F.col("doc_id").alias("b"))
    links = checked.where("linked and rep <> grp").select(F.col("grp").alias("a"), F.col("rep").alias("b")).union(confirmed).union(copies)
    found = connected_components(links, "a", "b")
    component = F.coalesce("component", "doc_id")
    return signed.join(found, F.col("doc_id") == F.col("vertex"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
