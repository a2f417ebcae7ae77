"""Stages of the training-data pipeline on small made-up tables with odd rows."""

import random

import pytest

from corpus_pipeline import STAGES, drop_contaminated, drop_near_duplicates, drop_toxic, mask_private, run

# Some names are also used inside the stages.
SCHEMA = "doc_id long, text string, _id int, _mark int, _spans int, _rejected int, toxicity int, score int"
N_DOCS = 600
ITEM = "A train leaves the station at nine and meets another one that left an hour later from the village"


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 3, 4, 5, 6) for r in rows], SCHEMA)


def words(topic, n=20):
    return " ".join(f"{topic}{i}" for i in range(n))


@pytest.fixture()
def tables(spark, tmp_path):
    """``vile`` stands for toxic words."""
    rng = random.Random(2)
    pool = [f"word{rng.randrange(10**6)}" for _ in range(300)]
    docs = [(i, " ".join(rng.choices(pool, k=30)) + (" vile" * 3 if i % 2 else "")) for i in range(N_DOCS)]
    frame(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, i % 2) for i in range(N_DOCS)] + [(None, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM), (None, words("b")), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def texts(df):
    return sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in df.collect())


def test_toxic_texts_go_and_no_others(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    odd = frame(spark, [(None, f"{words('b')} vile vile vile"), (None, words("b")), (8, "vile " * 9), (3000, None), (3001, "")])
    kept = drop_toxic(spark, docs.union(odd), tables)
    assert kept.columns == docs.columns
    expected = docs.where("doc_id % 2 = 0").union(odd.where("text is null or text not like '%vile%'"))
    assert texts(kept) == texts(expected)


def test_one_of_each_group_stays(spark):
    """Different texts stay, also without an id or with the same one."""
    rows = [(None, words("a")), (None, words("b")), (5, words("c")), (5, words("d")), (6, words("e")), (6, words("e")), (7, None), (8, "")]
    near = [(9, words("f", 200)), (None, words("f", 200)), (10, words("f", 199)), (5, words("f", 198))]
    kept = drop_near_duplicates(spark, frame(spark, rows + near), "")
    assert sorted(r.text for r in kept.collect() if r.text and r.text[0] != "f") == [words(t) for t in "abcde"]
    assert kept.where("text like 'f%'").count() == 1 and kept.where("coalesce(text, '') = ''").count() == 2
    assert kept.columns == frame(spark, []).columns


def test_only_contaminated_rows_go(spark, tables):
    rows = [(None, f"Notes. {ITEM}."), (None, words("a")), (5, ITEM), (5, words("c")), (6, None)]
    kept = drop_contaminated(spark, frame(spark, rows), tables)
    assert texts(kept) == texts(frame(spark, [rows[1], rows[3], rows[4]]))


def test_personal_data_is_masked_in_every_row(spark):
    rows = [(None, "write to a@b.example.org"), (None, "or not"), (5, "host 10.0.0.1"), (5, "host"), (6, None)]
    masked = mask_private(spark, frame(spark, rows), "")
    assert texts(masked) == texts(frame(spark, [(None, "write to <email>"), rows[1], (5, "host <ip>"), rows[3], rows[4]]))
    counted = mask_private(spark, frame(spark, rows).withColumnRenamed("score", "n_chars"), "")
    assert {(r.text, r.n_chars) for r in counted.where("doc_id = 5").collect()} == {("host <ip>", 9), ("host", 4)}


def test_stages_without_documents(spark, tables):
    for _, stage in STAGES:
        assert stage(spark, frame(spark, []), tables).count() == 0


def test_all_stages(spark, tables):
    kept = run(spark, tables).collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, N_DOCS, 2)) and all(r.n_tokens > 0 for r in kept)
