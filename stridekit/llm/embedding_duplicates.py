"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations learned from a sample turn a vector into 256 bits that are each on for about half
of the vectors. The bits are cut into 16 tables of 16. Two vectors with a cosine of 0.98
differ in about one bit of 16, so they agree on all bits of at least one table with a chance
of 99.9 %. Vectors that meet in a table are compared by their original values. Equal vectors
are one from the start, and a table entry with many vectors is dealt out in pairs of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.components import connected_components
from stridekit.llm.tables import block_pairs, by_group, grouped_batches, in_groups, store
from stridekit.sources.tables import read_table

TABLES, TABLE_BITS = 16, 16
BLOCK = 256
SAMPLE = 10_000


def unit_rows(lists: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of length one; shorter ones are filled up with zeros."""
    out = np.zeros((len(lists), size))
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lists)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, column] = lists.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt(np.square(out).sum(axis=1, keepdims=True))


def learn_codes(x: np.ndarray, bits: int = TABLES * TABLE_BITS, rounds: int = 20, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Directions and thresholds for ``bits`` balanced bits.

    Iterative quantisation: turn the main axes so that rotated values lie close to their
    signs, by turns taking the signs and solving for the best rotation. Several rotations from
    different starts are put side by side until there are enough bits.
    """
    rng = np.random.default_rng(seed)
    middle = x.mean(axis=0)
    axes = np.linalg.svd((x - middle).T @ (x - middle))[0][:, :bits]
    main = (x - middle) @ axes
    width = main.shape[1]
    found = []
    while sum(f.shape[1] for f in found) < bits:
        turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(main @ turn >= 0, 1.0, -1.0).T @ main)
            turn = (left @ right).T
        found.append(axes @ turn)
    directions = np.concatenate(found, axis=1)[:, :bits]
    return directions, np.median(x @ directions, axis=0)


def _post(size: int, directions: np.ndarray, thresholds: np.ndarray):
    """Table entries and the code of each vector."""

    def run(batches):
        for batch in batches:
            bits = unit_rows(batch.column(2), size) @ directions > thresholds
            codes = np.packbits(bits, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array([c.tobytes() for c in codes], pa.binary())],
                ["rep", "copies", "embedding", "code"],
            )

    return run


def _compare(size: int, least: float):
    """Count each close pair once, in the first table where it meets, and link the vectors."""

    def run(batches):
        for table, bounds in grouped_batches(batches, ["label", "tbl", "entry", "block_a", "block_b"], rows=4_000):
            x = unit_rows(table["embedding"].combine_chunks(), size)
            codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint16).reshape(-1, TABLES)
            ids, copies, block, number, first_block, last_block = (
                table[c].to_numpy() for c in ("rep", "copies", "block", "tbl", "block_a", "block_b")
            )
            left, right, links = [], [], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                close = x[a:b] @ x[a:b].T >= least
                np.fill_diagonal(close, False)
                if first_block[a] != last_block[a]:
                    close &= block[a:b, None] != block[None, a:b]
                if not close.any():
                    continue
                i, j = np.nonzero(close)
                new = ~(codes[a + i, : number[a]] == codes[a + j, : number[a]]).any(axis=1)
                count = np.bincount(i[new], weights=copies[a + j[new]], minlength=b - a).astype(np.int64)
                # A spanning forest of the links stands for all of them.
                waiting = close.any(axis=1)
                while waiting.any():
                    start = int(waiting.argmax())
                    waiting[start] = False
                    reached = [start]
                    while reached:
                        at = reached.pop()
                        near = np.flatnonzero(close[at] & waiting)
                        waiting[near] = False
                        reached.extend(near.tolist())
                        left.extend([ids[a + at]] * len(near))
                        right.extend(ids[a + near].tolist())
                        links.extend([0] * len(near))
                counted = np.flatnonzero(count)
                left.extend(ids[a + counted].tolist())
                right.extend([None] * len(counted))
                links.extend(count[counted].tolist())
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64()), pa.array(links, pa.int64())], ["a", "b", "links"])

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, sample: int = SAMPLE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id,
    embedding, label``).

    Vectors of one label are linked if their cosine in double precision is at least ``cosine``.
    A null label, and a vector that is null, empty, zero or holds a null or non-finite value,
    links with nothing. Vectors of different lengths are compared as if filled up with zeros.
    Rows that repeat an id are one vertex; a null id links with nothing and is kept. The
    rotations are learned from at most ``sample`` vectors; every vector is indexed. Other
    columns are ignored. ``vec_id`` must be an integer.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))
    copies = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    distinct = store(copies, "vectors")
    size = distinct.agg(F.max(F.size("embedding"))).first()[0]
    if size is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    picked = distinct.orderBy(F.xxhash64("rep"), "rep").limit(sample).select("embedding").toArrow()
    directions, thresholds = learn_codes(unit_rows(picked["embedding"].combine_chunks(), size))

    schema = "rep long, copies long, embedding array<double>, code binary"
    kind = dict(distinct.dtypes)["label"]

    def coded(batches):
        for batch in batches:
            inner = pa.RecordBatch.from_arrays([batch.column(i) for i in range(3)], ["rep", "copies", "embedding"])
            for out in _post(size, directions, thresholds)([inner]):
                yield pa.RecordBatch.from_arrays([*out.columns, batch.column(3)], ["rep", "copies", "embedding", "code", "label"])

    codes = store(distinct.select("rep", "copies", "embedding", "label").mapInArrow(coded, f"{schema}, label {kind}"), "codes")
    tables = F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1)))
    entries = codes.select("rep", "label", "code", tables.alias("tbl"))
    entries = entries.withColumn("entry", F.hex(F.substring("code", F.col("tbl") * (TABLE_BITS // 8) + 1, F.lit(TABLE_BITS // 8))))
    entries = entries.select("rep", "tbl", "entry", F.xxhash64("label", "tbl", "entry").alias("key"))
    met = block_pairs(in_groups(entries, "key"), "rows", ["rep"], BLOCK).withColumnRenamed("rep", "_rep")
    met = met.join(codes, F.col("_rep") == F.col("rep")).drop("_rep", "key")
    keys = ["label", "tbl", "entry", "block_a", "block_b"]
    pairs = store(by_group(met, *keys).mapInArrow(_compare(size, cosine), "a long, b long, links long"), "pairs")
    counts = pairs.where("b is null").groupBy(F.col("a").alias("_a")).agg(F.sum("links").alias("links"))
    same = usable.join(distinct.withColumnsRenamed({"label": "_label", "embedding": "_embedding"}), (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")))
    owners = store(same.select("vec_id", "rep", "copies"), "owners")
    links = pairs.where("b is not null").select("a", "b").union(owners.where("vec_id <> rep").select("rep", "vec_id"))
    found = connected_components(links, "a", "b")
    per_id = owners.join(counts, F.col("rep") == F.col("_a"), "left").groupBy(F.col("vec_id").alias("_id")).agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id")
        .join(per_id, F.col("vec_id") == F.col("_id"), "left")
        .join(found, F.col("vec_id") == F.col("vertex"), "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors within each label."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
