"""Sources and sinks: raw folders, grouped tables, text lines and reports, line numbers."""

import os

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stridekit.operators.numbering import number_by_group
from stridekit.plans.cleaning import CLEAN_COLUMNS, clean_results
from stridekit.plans.jobs import parse_k, read_clean_table, run_clean, run_clean_and_top_races, write_clean_table
from stridekit.plans.texts import cleaned_lines
from stridekit.sources.raw_files import read_raw_results
from stridekit.sources.results import read_result_text
from stridekit.sources.tables import read_table
from stridekit.sources.text_sink import write_lines, write_report
from tests.frames import assert_same_rows, spark_rows

import pytest

# Invented raw result files with awkward names.
FILES = {
    "16paris10.csv": ["1;Dupont Jean;0:35:12;Senior;AC Nord", "2;Martin;Lou;Veteran 1;1h02'03\""],
    "16a+b10.csv": ["1;Roux Al;00:42:00;Espoir"],
    "16orléans21": ["1;Petit Sam;01:41:00;Junior;US Sud"],
    "16le mans10.csv": ["1;Blanc Jo;00:43:00;Cadet"],
    "notes.txt": ["Place;Nom;Temps"],
}


def make_folder(folder):
    os.makedirs(folder)
    for name, lines in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return folder


def test_raw_folder_reader_keeps_file_names(spark, tmp_path):
    folder = make_folder(str(tmp_path / "raw"))
    raw = read_raw_results(spark, folder)
    assert sorted({r["file_name"] for r in raw.collect()}) == sorted(FILES)
    clean = clean_results(raw)
    assert sorted((r["city"], r["distance"]) for r in clean.collect()) == [("a+b", "10"), ("orléans", "21"), ("paris", "10"), ("paris", "10")]


def test_clean_job_rerun_takes_the_place_of_the_first(spark, tmp_path):
    folder = make_folder(str(tmp_path / "raw"))
    out = str(tmp_path / "out")
    with pytest.raises(ValueError):
        read_clean_table(spark, out)
    run_clean(spark, folder, out)
    assert read_clean_table(spark, out).count() == 4
    # An invented late delivery, and an attempt that was stopped before it finished.
    with open(os.path.join(folder, "17lyon10.csv"), "w", encoding="utf-8") as f:
        f.write("1;Noir Max;0:41:00;Senior\n")
    run_clean(spark, folder, out)
    os.makedirs(os.path.join(out, "clean", "stopped", "_temporary"))
    back = read_clean_table(spark, out)
    assert back.count() == 5
    assert sorted({r["distance"] for r in back.collect()}) == ["10", "21"]


def test_grouped_table_keeps_text_distances(spark, sf001, tmp_path):
    clean = clean_results(read_table(spark, sf001, "race_files").select("file_name", "line"))
    out = str(tmp_path / "grouped")
    write_clean_table(clean, out)
    back = spark.read.schema(", ".join(f"{c} string" for c in CLEAN_COLUMNS)).parquet(out).select(*CLEAN_COLUMNS)
    assert_same_rows(spark_rows(back), spark_rows(clean))


def test_cleaned_text_round_trip(spark, sf001, tmp_path):
    clean = clean_results(read_table(spark, sf001, "race_files").select("file_name", "line"))
    lines = cleaned_lines(clean)
    nos = [r[0] for r in lines.select("line_no").orderBy("line_no").collect()]
    assert nos == list(range(1, clean.count() + 1))
    out = str(tmp_path / "text")
    write_lines(lines, out)
    back = read_result_text(spark, out).select(*CLEAN_COLUMNS)
    expected = clean.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c == "club" else F.col(c) for c in CLEAN_COLUMNS])
    assert_same_rows(spark_rows(back), spark_rows(expected))
    keys = [r["k"] for r in lines.orderBy("line_no").select(F.substring_index("line", ";\t", 1).alias("k")).collect()]
    assert keys == sorted(keys, key=lambda s: (s + ";").encode())


def test_numbers_are_consecutive_and_in_group_order(spark):
    # A third of the rows are in one group, and a third are copies of one value.
    group = F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id") * 7919 % 1000)
    value = F.when(F.col("id") % 3 == 1, F.lit("same")).otherwise(F.col("id").cast("string"))
    df = spark.range(0, 50000, 1, 7).select(group.alias("g"), F.concat_ws("-", group, value).alias("v"))
    got = number_by_group(df, "g", "v").orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == list(range(1, 50001))
    groups = [int(r["v"].split("-")[0]) for r in got]
    assert groups == sorted(groups)
    assert sorted(r["v"] for r in got) == sorted(r["v"] for r in df.collect())


def test_many_copies_of_one_line(spark):
    df = spark.range(25001).select(F.lit("g").alias("g"), F.lit("v").alias("v"))
    assert sorted(r["line_no"] for r in number_by_group(df, "g", "v").collect()) == list(range(1, 25002))


def test_existing_output_is_left_alone(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "line_no int, line string")
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("keep")
    for write in (write_lines, write_report):
        with pytest.raises(AnalysisException):
            write(df, str(tmp_path / "mine"))
    assert (tmp_path / "mine" / "notes.txt").read_text() == "keep"


def test_ranking_job_writes_ordered_lines(spark, tmp_path):
    folder = make_folder(str(tmp_path / "raw"))
    out = str(tmp_path / "out")
    run_clean_and_top_races(spark, folder, out, "3")
    text = spark.read.text(os.path.join(out, "top_races")).collect()
    assert [r[0] for r in text] == ["10 - 1\tparis;16;10 : 2", "10 - 2\ta+b;16;10 : 1", "21 - 1\torléans;16;21 : 1"]
    with pytest.raises(ValueError):
        run_clean_and_top_races(spark, folder, out, "three")
    assert parse_k("-2") == -2


def test_report_is_one_file(spark, tmp_path):
    df = spark.createDataFrame([(2, "b"), (1, "a")], "line_no int, line string")
    out = str(tmp_path / "report")
    write_report(df, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as f:
        assert f.read().splitlines() == ["a", "b"]


def test_reports_of_rankings(spark, sf001, tmp_path):
    from stridekit.plans.jobs import REPORT_LAYOUTS, run_report

    for name in REPORT_LAYOUTS:
        out = str(tmp_path / name)
        run_report(spark, name, sf001, out)
        assert spark.read.text(out).count() > 0
    out = str(tmp_path / "clubs")
    run_report(spark, "top_clubs", sf001, out, k=3)
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert [x.split("\t")[0] for x in lines] == ["1", "2", "3"]


def test_city_population_job_reports_counters(spark, tmp_path):
    from stridekit.plans.jobs import run_city_population

    folder = tmp_path / "cities"
    folder.mkdir()
    # Invented city list lines.
    (folder / "part.csv").write_text(
        "Country,City,Name,Region,Population,Lat,Lon\naa,alpha,Alpha,01,250,0,0\naa,alpha,Alpha,02,120,0,0\n"
        "aa,beta,Beta,01,401,0,0\nbb,gamma,Gamma,01,1000,0,0\nbb,delta,Delta,01,,0,0\nbb,zeta,Zeta,01,0,0,0\n"
    )
    counters = run_city_population(spark, str(folder), str(tmp_path / "out"))
    assert counters == {"nb_cities": 5, "nb_pop": 4, "total_pop": 1651}
    lines = sorted(r[0] for r in spark.read.text(str(tmp_path / "out" / "city_population")).collect())
    assert lines == ["aa,alpha\t250", "aa,beta\t401", "bb,gamma\t1000", "bb,zeta\t0"]


def test_cleaned_text_job(spark, tmp_path):
    from stridekit.plans.jobs import run_cleaned_text

    folder = make_folder(str(tmp_path / "raw"))
    run_cleaned_text(spark, folder, str(tmp_path / "out"))
    lines = [r[0] for r in spark.read.text(str(tmp_path / "out" / "cleaned_text")).collect()]
    assert len(lines) == 4 and all(line.endswith(";") and ";\t" in line for line in lines)


def test_write_results_and_type_them_back(spark, sf001, tmp_path):
    from stridekit.sources.results import with_category, with_measures
    from stridekit.sources.text_sink import write_results

    clean = clean_results(read_table(spark, sf001, "race_files").select("file_name", "line"))
    write_results(clean, str(tmp_path / "text"), "text")
    back = read_result_text(spark, str(tmp_path / "text"))
    typed = with_category(with_measures(clean)).select("time_s", "distance_km", "category")
    assert_same_rows(spark_rows(back.select("time_s", "distance_km", "category")), spark_rows(typed))
    write_results(clean, str(tmp_path / "pq"))
    assert spark.read.schema(", ".join(f"{c} string" for c in CLEAN_COLUMNS)).parquet(str(tmp_path / "pq")).count() == clean.count()
    with pytest.raises(ValueError):
        with_category(clean, "other")


def test_line_reports_are_single_files(spark, sf001, tmp_path):
    from stridekit.plans.catalog import QUERIES
    from stridekit.plans.jobs import run_report

    for name in ("speed_histogram_report", "city_log_histogram_report"):
        out = tmp_path / name
        run_report(spark, name, sf001, str(out))
        parts = [p for p in os.listdir(out) if p.startswith("part-")]
        assert len(parts) == 1
        text = (out / parts[0]).read_text().splitlines()
        expected = [r["line"] for r in QUERIES[name](spark, sf001).orderBy("line_no").collect()]
        assert text == expected
