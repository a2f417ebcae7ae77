"""Standards, consolidation, winners and summaries on small tables with known answers."""

from stridekit.__main__ import main
from stridekit.plans.files import consolidate
from stridekit.plans.jobs import read_clean_table, read_consolidated
from stridekit.plans.points import share_within
from stridekit.plans.prediction import category_time_standards
from stridekit.plans.races import race_summary, race_winners, runner_race_history
from stridekit.plans.texts import cleaned_results_text
from tests.helpers import result_line


def test_standards_count_from_the_slowest(spark, tables_from_rows):
    times = [5400, 6000, 6600, 7200, 7800]
    lines = [result_line("metz", "20", "21", t, "SENIOR", i, f"R{i}") for i, t in enumerate(times)]
    folder = tables_from_rows(result_lines=lines)
    rows = {r.p: r.time_s for r in category_time_standards(spark, folder).collect()}
    assert rows == {20: 7800, 30: 7800, 40: 7200, 50: 7200, 60: 6600, 70: 6600, 80: 6000, 90: 6000}


def test_winners_summary_and_history(spark, tables_from_rows):
    rows = [(1800, "ANA", "C1"), (1800, "BEA", ""), (1900, "ANA", "C1"), (2000, "CLO", "C2")]
    lines = [result_line("metz", "20", "10", t, "SENIOR", i, n, c) for i, (t, n, c) in enumerate(rows)]
    folder = tables_from_rows(result_lines=lines)
    assert {(r.name, r.time_s) for r in race_winners(spark, folder).collect()} == {("ANA", 1800), ("BEA", 1800)}
    summary = race_summary(spark, folder).collect()
    assert [tuple(r)[3:] for r in summary] == [(4, 3, 2, 1800, 1800, 2000)]
    history = {r.name: (r.results, r.races, r.distances) for r in runner_race_history(spark, folder).collect()}
    assert history == {"ANA": (2, 1, 1), "BEA": (1, 1, 1), "CLO": (1, 1, 1)}


def test_consolidation_keeps_the_newest_version_and_one_copy(spark):
    old, new = "2024-01-01 00:00:00", "2024-02-01 00:00:00"
    first, second = "1;DOE Jane;00:40:00;SENIOR;CLUB", "1;DOE Jane;00:41:00;SENIOR;CLUB"
    rows = [("20metz10.csv", old, first), ("20metz10.csv", new, second), ("20metz10.csv", new, second),
            ("20metz10b.csv", old, "x"), ("21metz10.csv", old, second), ("21metz10.csv", old, second), ("notes.txt", old, second)]
    raw = spark.createDataFrame(rows, "file_name string, file_modified string, line string")
    raw = raw.withColumn("file_modified", raw.file_modified.cast("timestamp"))
    kept = consolidate(raw).collect()
    assert [(r.year, r.time) for r in kept] == [("20", "00:41:00")]


def test_empty_points_have_no_share(spark):
    row = share_within(spark.createDataFrame([], "id long, x double, y double")).first()
    assert tuple(row) == (0, 0, None, None)


def test_points_report_is_ordered(spark, tmp_path):
    points = [(3, 0.5, 0.25), (1, 0.0, 1.0), (2, 0.125, 0.5)]
    spark.createDataFrame(points, "id long, x double, y double").write.parquet(str(tmp_path / "points.parquet"))
    assert main(["report", "points_text", str(tmp_path), str(tmp_path / "out"), "--local"]) == 0
    files = sorted((tmp_path / "out").glob("part-*"))
    lines = [line for f in files for line in f.read_text().splitlines()]
    assert lines == ["1\tPoint2D.Double[0.0, 1.0]", "2\tPoint2D.Double[0.125, 0.5]", "3\tPoint2D.Double[0.5, 0.25]"]


def test_short_times_table(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "20metz05.csv").write_text("1;DOE Jane;21:10;SENIOR;CLUB\n2;ROE Jim;0:22:10;SENIOR\n")
    found = {}
    for command in ("clean", "clean-short-times"):
        assert main([command, str(tmp_path / "raw"), str(tmp_path / command), "--local"]) == 0
        found[command] = sorted(tuple(r) for r in read_clean_table(spark, str(tmp_path / command)).collect())
    slow = ("metz", "20", "05", "00:22:10", "SENIOR", "2", "ROE JIM", "")
    assert found == {"clean": [slow], "clean-short-times": [("metz", "20", "05", "00:21:10", "SENIOR", "1", "DOE JANE", "CLUB"), slow]}


def test_consolidated_table_after_a_second_run(spark, tmp_path):
    """Made-up files: a copy under another name and a repeated line count once."""
    (tmp_path / "raw").mkdir()
    for name in ("20metz10.csv", "21metz10.csv"):
        (tmp_path / "raw" / name).write_text("1;DOE Jane;00:41:00;SENIOR;CLUB\n" * 2)
    out = str(tmp_path / "out")
    for _ in range(2):
        assert main(["consolidate", str(tmp_path / "raw"), out, "--local"]) == 0
        assert [r.year for r in read_consolidated(spark, out).collect()] == ["20"]
    runs = spark.read.parquet(out + "/consolidated")
    assert runs.count() == 2 and runs.where(runs.run == runs.agg({"run": "max"}).first()[0]).count() == 1


def test_numbered_text_parses_each_line_once(spark, sf001):
    lines = cleaned_results_text(spark, sf001)
    assert "race_files.parquet" not in lines._jdf.queryExecution().executedPlan().toString()
