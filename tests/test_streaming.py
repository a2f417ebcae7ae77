"""Streaming and incremental jobs: restarts lose nothing and double nothing."""

import pyspark.sql.functions as F
import pytest
from pyspark.sql import Window

from stridekit.plans.catalog import QUERIES
from stridekit.plans.cleaning import clean_results
from stridekit.plans.races import participation
from stridekit.plans.points import share_within
from stridekit.sources.results import read_results
from stridekit.sources.tables import read_table
from stridekit.streaming.deliveries import month_counts, monthly_lines, read_bests, start_bests_stream, start_monthly_stream, stream_personal_bests
from stridekit.streaming.incremental import compact, current_rows, start_upsert_stream
from stridekit.streaming.jobs import current_share, race_counts, start_clean_stream, start_participation_stream, start_radius_stream
from tests.frames import assert_same_rows, spark_rows


def test_clean_stream_restart(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "race_files")
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    ranked = raw.withColumn("_b", F.ntile(3).over(Window.orderBy("file_modified", "file_name")))
    for b in (1, 2):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(src)
    start_clean_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    ranked.where(F.col("_b") == 3).drop("_b").coalesce(1).write.mode("append").parquet(src)
    start_clean_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    start_clean_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    expected = spark_rows(clean_results(raw.select("file_name", "line")))
    assert_same_rows(spark_rows(spark.read.parquet(out)), expected)


def test_participation_stream_restart(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "result_lines").withColumn("_id", F.monotonically_increasing_id())
    src, table, ck = (str(tmp_path / n) for n in ("src", "counts", "ck"))
    ranked = lines.withColumn("_b", F.ntile(4).over(Window.orderBy("_id"))).drop("_id")
    for b in (1, 2):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(src)
    start_participation_stream(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    for b in (3, 4):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(src)
    start_participation_stream(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    start_participation_stream(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    got = race_counts(spark, table)
    assert_same_rows(spark_rows(got.select("city", "year", "distance", "participants")), spark_rows(participation(read_results(spark, sf001))))


def test_radius_stream_restart(spark, sf001, tmp_path):
    pts = read_table(spark, sf001, "points")
    src, table, ck = (str(tmp_path / n) for n in ("src", "share", "ck"))
    ranked = pts.withColumn("_b", F.ntile(3).over(Window.orderBy("id")))
    ranked.where(F.col("_b") == 1).drop("_b").coalesce(1).write.mode("append").parquet(src)
    start_radius_stream(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    for b in (2, 3):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(src)
    start_radius_stream(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    got = current_share(spark, table)
    assert_same_rows(spark_rows(got), spark_rows(share_within(pts)))


def by_landing(raw, parts):
    """Raw lines in batches by landing time; lines that landed together stay together."""
    times = [r[0] for r in raw.select("file_modified").distinct().orderBy("file_modified").collect()]
    bounds = [times[len(times) * i // parts] for i in range(parts)] + [None]
    ends = [F.lit(True) if b is None else F.col("file_modified") < F.lit(b) for b in bounds[1:]]
    return [raw.where((F.col("file_modified") >= F.lit(a)) & end) for a, end in zip(bounds, ends)]


def deliver(batch, folder):
    batch.coalesce(1).write.mode("append").parquet(folder)


def test_incremental_upsert_any_split_and_rerun(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "race_files")
    newest = raw.groupBy("file_name").agg(F.max("file_modified").alias("file_modified"))
    latest_only = raw.join(newest, ["file_name", "file_modified"], "left_semi")
    expected = spark_rows(clean_results(latest_only, keep=("file_name", "file_modified")))
    source, table, progress = (str(tmp_path / n) for n in ("source", "table", "progress"))
    for batch in by_landing(raw, 3):
        deliver(batch, source)
        for _ in range(2):  # the second start finds nothing new
            start_upsert_stream(spark, source, table, progress).awaitTermination()
    assert_same_rows(spark_rows(current_rows(spark, table)), expected)


def test_months_and_late_lines_after_restarts(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "race_files")
    source, table, late, progress = (str(tmp_path / n) for n in ("source", "table", "late", "progress"))
    for batch in by_landing(raw, 2):
        deliver(batch, source)
        for _ in range(2):
            for query in start_monthly_stream(spark, source, table, late, progress, days=-200):
                query.awaitTermination()
    expected = monthly_lines(raw, days=-200)
    assert_same_rows(spark_rows(month_counts(spark, table)), spark_rows(expected))
    assert spark.read.parquet(late).count() == expected.agg(F.sum("late_lines")).first()[0] > 0


def test_the_season_closes_after_thirty_days(spark):
    rows = [("23vormel10.csv", "2024-01-30 23:59:59", "x"), ("23vormel10.csv", "2024-01-31 00:00:00", ""), ("notes", "2024-01-31 00:00:00", "")]
    raw = spark.createDataFrame(rows, "file_name string, file_modified string, line string").withColumn("file_modified", F.to_timestamp("file_modified"))
    assert [(str(r.month), r.lines, r.late_lines) for r in monthly_lines(raw).collect()] == [("2024-01-01", 2, 1)]


def test_personal_bests_in_any_split(spark, sf001, tmp_path):
    source, table, progress = (str(tmp_path / n) for n in ("source", "table", "progress"))
    for batch in by_landing(read_table(spark, sf001, "race_files"), 4):
        deliver(batch, source)
        start_bests_stream(spark, source, table, progress).awaitTermination()
    once = spark_rows(stream_personal_bests(spark, sf001))
    assert_same_rows(spark_rows(read_bests(spark, table)), once)


def test_personal_bests_when_a_batch_is_run_again(spark, tmp_path):
    """Made-up times: equal and slower ones are no bests."""
    from stridekit.streaming.deliveries import BEST_SCHEMA, add_records

    table = str(tmp_path / "bests")
    spark.createDataFrame([], BEST_SCHEMA).write.parquet(table)
    times = [("2021-01-01", "40"), ("2021-02-01", "42"), ("2021-03-01", "40"), ("2021-04-01", "39"), ("2021-04-01", "38"), ("2021-05-01", "37")]
    rows = [("20metz10.csv", day, f"1;ROI Ana;00:{minutes}:00;SENIOR") for day, minutes in times]
    raw = spark.createDataFrame(rows, "file_name string, file_modified string, line string").withColumn("file_modified", F.to_timestamp("file_modified"))
    for batch in (raw.limit(2), raw.where("file_modified > '2021-02-15'"), raw.where("file_modified > '2021-02-15'")):
        add_records(batch, table)
    found = {(r.best_s, r.previous_s) for r in read_bests(spark, table).collect()}
    assert found == {(2280, 2400), (2220, 2280)} and read_bests(spark, table).count() == 2


def test_stream_queries_equal_batch_queries_on_odd_tables(spark, odd_dir):
    from stridekit.plans.catalog import QUERIES

    pairs = [
        ("stream_clean_race_files", "clean_race_files"),
        ("stream_race_participation", "race_participation"),
        ("stream_top_races", "top_races"),
        ("stream_share_within_radius", "share_within_radius"),
    ]
    for streamed, batch in pairs:
        expected = QUERIES[batch](spark, odd_dir)
        got = QUERIES[streamed](spark, odd_dir).select(*expected.columns)
        assert_same_rows(spark_rows(got), spark_rows(expected))
    raw = read_table(spark, odd_dir, "race_files")
    newest = raw.groupBy("file_name").agg(F.max("file_modified").alias("file_modified"))
    expected = clean_results(raw.join(newest, ["file_name", "file_modified"], "left_semi"), keep=("file_name", "file_modified"))
    got = QUERIES["incremental_clean_upsert"](spark, odd_dir).select(*expected.columns)
    assert_same_rows(spark_rows(got), spark_rows(expected))


SEVERAL_FILES = {
    "stream_clean_race_files": "race_files",
    "stream_monthly_deliveries": "race_files",
    "stream_race_participation": "result_lines",
    "stream_share_within_radius": "points",
    "stream_top_races": "result_lines",
}


@pytest.mark.parametrize("query", SEVERAL_FILES)
def test_streams_read_tables_of_several_files(spark, sf001, tmp_path, query):
    table = SEVERAL_FILES[query]
    read_table(spark, sf001, table).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert_same_rows(spark_rows(QUERIES[query](spark, str(tmp_path))), spark_rows(QUERIES[query](spark, sf001)))


def test_incremental_batch_without_kept_rows(spark, tmp_path):
    """Made-up versions of one file: only the second has a result."""
    source, table, progress = (str(tmp_path / n) for n in ("source", "table", "progress"))
    found = []
    for day, line in (("2016-01-01", "Place;Nom;Temps"), ("2016-02-01", "1;Dupont Jean;0:35:12;Senior"), ("2016-03-01", "withdrawn")):
        batch = spark.createDataFrame([("16paris10.csv", day, line)], "file_name string, file_modified string, line string")
        deliver(batch.withColumn("file_modified", F.to_timestamp("file_modified")), source)
        start_upsert_stream(spark, source, table, progress).awaitTermination()
        found.append([r["name"] for r in current_rows(spark, table).collect()])
    assert found == [[], ["DUPONT JEAN"], []]


def test_table_goes_on_after_compaction(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "race_files")
    tables = []
    for i, batch in enumerate(by_landing(raw, 3)):
        source, table, progress = (str(tmp_path / f"{n}{i}") for n in ("source", "table", "progress"))
        deliver(batch, source)
        start_upsert_stream(spark, source, table, progress).awaitTermination()
        tables.append(table)
    compacted = str(tmp_path / "compacted")
    compact(spark, compacted, *tables[:2])
    assert_same_rows(spark_rows(current_rows(spark, compacted, tables[2])), spark_rows(current_rows(spark, *tables)))
    newest = raw.groupBy("file_name").agg(F.max("file_modified").alias("file_modified"))
    expected = clean_results(raw.join(newest, ["file_name", "file_modified"], "left_semi")).count()
    assert current_rows(spark, compacted, tables[2]).count() == expected


def test_counts_go_on_after_compaction(spark, tmp_path):
    from stridekit.streaming.jobs import compact_race_counts

    # Invented result lines, delivered in two files.
    line = "paris;16;10;\t00:40:00;SENIOR;1;A B;CLUB;"
    src, table, compacted, ck = (str(tmp_path / n) for n in ("src", "counts", "compacted", "ck"))
    deliver = lambda lines: spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.mode("append").parquet(src)
    deliver([line, line])
    start_participation_stream(spark, src, table, ck).awaitTermination()
    compact_race_counts(spark, table, compacted)
    deliver([line, line.replace("paris", "lyon")])
    start_participation_stream(spark, src, compacted, ck).awaitTermination()
    got = {r["city"]: r["participants"] for r in race_counts(spark, compacted).collect()}
    assert got == {"paris": 3, "lyon": 1}
