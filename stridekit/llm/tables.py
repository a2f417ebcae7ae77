"""Intermediate tables and grouped streaming shared by the operators of this package."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridekit.llm.text_arrays import text_buffers
from stridekit.streaming.storage import fresh_run_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor never forces them to repeat what
    led there. Spark deletes nothing here; the folder goes with the run's checkpoints.
    """
    path = fresh_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def grouped_batches(batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup the batches of a sorted partition so that no group is cut.

    Yields tables of whole groups with the row numbers where groups begin (and the row
    count at the end). The rows held at once are ``rows`` plus one group, so callers keep
    groups bounded.
    """
    held: list[pa.RecordBatch] = []
    count = 0

    def cut(final: bool):
        table = pa.Table.from_batches(held).combine_chunks()
        changed = np.zeros(table.num_rows, dtype=bool)
        changed[0] = True
        for key in keys:
            values = table[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(changed)
        if final:
            return table, np.append(starts, table.num_rows), []
        last = int(starts[-1])
        rest = table.slice(last).to_batches()
        return table.slice(0, last), starts, rest

    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table, bounds, held = cut(final=False)
            count = sum(b.num_rows for b in held)
            if table.num_rows:
                yield table, bounds
    if held:
        table, bounds, _ = cut(final=True)
        yield table, bounds


def by_group(df: DataFrame, *keys: str) -> DataFrame:
    """Bring equal keys together, sorted, for ``grouped_batches``."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def block_pairs(df: DataFrame, rows: str, member: Sequence[str], size: int) -> DataFrame:
    """Deal each group's members into blocks and each pair of blocks into a group of its own.

    ``rows`` has the number of rows of a row's group (or more). A group of g rows is cut into
    ceil(g / size) blocks by a hash of ``member``. A row goes once to every pair of blocks
    that holds its own, so any two rows of a group meet and no task needs more than about two
    blocks at once, however large the group. Replaces ``rows`` by ``block_a`` <= ``block_b``
    and ``block``, the row's own.
    """
    blocks = F.ceil(F.col(rows) / F.lit(size)).cast("int")
    own = F.pmod(F.xxhash64(*member, F.lit(7)), blocks).cast("int")
    dealt = df.withColumn("block", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    pair = {"block_a": F.least("block", "_other"), "block_b": F.greatest("block", "_other")}
    return dealt.withColumns(pair).drop(rows, "_other")


def in_groups(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` stands in other rows too, with ``rows``, their number."""
    return df.withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy(key))).where("rows > 1")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has such a column."""
    while name in df.columns:
        name += "_"
    return name


def map_texts(rows: DataFrame, text: str, schema: str | StructType, start) -> DataFrame:
    """Run a numpy step over whole texts, a few megabytes at a time.

    ``start()`` is called once per task and returns a function of (rows of the batch, their
    ``Texts``) that gives the output columns in the order of ``schema``.
    """
    names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names

    def run(batches):
        step = start()
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for texts in text_buffers(column):
                columns = step(batch.slice(texts.first_row, len(texts)), texts)
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return rows.mapInArrow(run, schema)


def _labelled_texts(docs: DataFrame, labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """``_id, _label, text`` of at most ``per_label`` ids of each label value.

    ``labelled`` has ``doc_id`` and ``label``. Rows are picked by a hash of the id, so the
    pick is the same in every run; only the picked ids are joined with the texts. Hashes are
    spread evenly, so the lowest few of a label are found by value before any row is sorted:
    what reaches the sort does not grow with the table.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = labelled.where(F.col(label).isNotNull()).select("doc_id", label)
    sizes = picked.groupBy(F.col(label).alias("_of")).agg(F.count(F.lit(1)).alias("_n"))  # one row a label
    share = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    picked = picked.join(F.broadcast(sizes), F.col(label) == F.col("_of")).where(share * F.col("_n") <= 2 * per_label + 100)
    picked = picked.select("doc_id", label)
    picked = picked.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_label).drop("_place")
    picked = picked.toDF("_id", "_label")
    found = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
    return found.select("_id", "_label", "text")


def _in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(((r[0], r[1], r[2] or "") for r in rows), key=lambda r: (r[0], str(r[1]), r[2]))


def labelled_sample(docs: DataFrame, labelled: DataFrame, label: str, per_label: int) -> list:
    """At most ``per_label`` texts of each label value for fitting a model on the driver."""
    return _in_order(_labelled_texts(docs, labelled, label, per_label).collect())


def fit_in_task(docs: DataFrame, labelled: DataFrame, label: str, per_label: int, fit: Callable[[list, list], object]) -> object:
    """What ``fit(texts, labels)`` returns for at most ``per_label`` texts of each label value.

    One task fits, so neither the texts nor what fitting needs takes memory on the driver,
    which gets the model alone.
    """

    def run(batches):
        rows = _in_order(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        model = pickle.dumps(fit([r[2] for r in rows], [r[1] for r in rows]))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    sample = _labelled_texts(docs, labelled, label, per_label).repartition(1)
    fitted = sample.mapInArrow(run, "model binary").first()
    return pickle.loads(fitted.model) if fitted else None
