"""Prepare documents for language-model training: filter, de-duplicate, clean and tokenise.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps, with
their columns; the last returns tokens. ``run`` writes what a stage returns as Parquet under
the shared checkpoint folder and reads it again for the next, so a lost executor repeats no
earlier stage.

Every stage takes tables without rows, null or repeated ids, null texts and further columns of any
name. Documents are told apart by id and text together, so one that is rejected takes no other along.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.bpe import encode_texts
from stridekit.llm.contamination import contaminated
from stridekit.llm.near_duplicates import near_duplicates
from stridekit.llm.personal_data import mask_personal_data
from stridekit.llm.tables import free_name, store
from stridekit.llm.toxicity import learning_rows, with_toxicity
from stridekit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity. Null and empty texts stay."""
    score = free_name(docs, "toxicity")
    scored = with_toxicity(docs, learning_rows(read_table(spark, tables_dir, "labels")), score)
    return scored.where((F.col(score) < 0.5) | (F.coalesce("text", F.lit("")) == "")).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Rows that repeat both id and text become one. Documents without words all stay.
    """
    groups = near_duplicates(_by_row(docs))
    return _without(docs, groups.where("not kept")).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, contaminated(_by_row(docs), read_table(spark, tables_dir, "benchmark")))


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars``, if there is such
    a column, brought up to date."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _row(docs: DataFrame) -> Column:
    """A number for each document, made of its id and text: ids may be null or stand twice."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.select(_row(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rows = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rows, _row(docs) == rows["_rejected"], "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("personal data", mask_private),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
