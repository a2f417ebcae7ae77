"""Cleaning raw result lines: field roles, names, times and file names."""

import pytest
from pyspark.sql import functions as F

from stridekit.functions.race_keys import race_key
from stridekit.plans.cleaning import clean_results, rejected_lines, time_tokens, with_line_fields
from tests.helpers import raw_lines

# Invented result lines covering each layout rule.
LINES = [
    ("1;Dupont Jean;0:35:12;1 Senior M;AC Nord", ("00:35:12", "1 SENIOR M", "1", "DUPONT JEAN", "AC NORD")),
    ("2;Martin;Lou;US Sud;Veteran 1;1h02'03\"", ("01:02:03", "VETERAN 1", "2", "MARTIN LOU", "US SUD")),
    ("3;Petit Sam;00:41:00;Junior", ("00:41:00", "JUNIOR", "3", "PETIT SAM", "")),
    ("4;Roux Al;AC Nord;00:42:00;Espoir;14.2", ("00:42:00", "ESPOIR", "4", "ROUX AL", "14.2")),
    ("5;Blanc Jo;00:43:00;Cadet;Seniors du Lac", ("00:43:00", "SENIORS DU LAC", "5", "BLANC JO", "")),
    ("6;Noir Ed;00:44:00;00:43:50;Minime", ("00:43:50", "MINIME", "6", "NOIR ED", "")),
    ("7;Gris Bo;00:45:00;Senior;AC Nord; ", ("00:45:00", "SENIOR", "7", "GRIS BO", "")),
    ("8;Vert Li;00:46:00;Senior;AC Nord;;", ("00:46:00", "SENIOR", "8", "VERT LI", "AC NORD")),
    ("9; Brun;00:47:00;Senior", ("00:47:00", "SENIOR", "9", " BRUN", "")),
    ("10;;;00:48:00;Senior", ("00:48:00", "SENIOR", "10", " ", "")),
    ("11;Bleu Max;42:10;Senior", None),
    ("12;Rose Kim;00:49:00;SEM", None),
    ("Place;Nom;Prenom;Temps;Cat;Club", None),
    ("13;Solo", None),
    (";;;", None),
    ("", None),
    ("\t14;Tab Lea;\t00:50:00\t;\tSenior\t;Club\tX\t", ("00:50:00", "SENIOR", "\t14", "TAB LEA", "CLUB\tX")),
]


def test_field_roles_and_kept_lines(spark):
    df = raw_lines(spark, [("16paris10.csv", line) for line, _ in LINES])
    got = sorted(tuple(r) for r in clean_results(df).select("time", "category_raw", "rank_raw", "name", "club").collect())
    expected = sorted(e for _, e in LINES if e is not None)
    assert got == expected
    rows = clean_results(df).select("city", "year", "distance").distinct().collect()
    assert [tuple(r) for r in rows] == [("paris", "16", "10")]


def test_every_line_is_kept_or_rejected_once(spark):
    df = raw_lines(spark, [("16paris10.csv", line) for line, _ in LINES] + [("paris10.csv", LINES[0][0])])
    kept = clean_results(df).count()
    rejected = rejected_lines(df)
    assert kept + rejected.count() == df.count()
    reasons = dict((r["line"], r["reason"]) for r in rejected.where(F.col("file_name") == "16paris10.csv").collect())
    assert reasons["11;Bleu Max;42:10;Senior"] == "no_time"
    assert reasons["12;Rose Kim;00:49:00;SEM"] == "no_category"
    assert reasons[";;;"] == "no_name"
    assert rejected.where(F.col("file_name") == "paris10.csv").first()["reason"] == "bad_file_name"


def test_short_times_accept_minutes_and_seconds(spark):
    df = raw_lines(spark, [("16paris10.csv", "11;Bleu Max;42:10;Senior"), ("16paris10.csv", "12;Vert Al;42'10\";Senior")])
    assert clean_results(df).count() == 0
    got = [r["time"] for r in clean_results(df, short_times=True).collect()]
    assert got == ["00:42:10", "00:42:10"]


def test_line_with_one_field_only_has_a_rank(spark):
    df = raw_lines(spark, [("16paris10.csv", "abc"), ("16paris10.csv", "abc;;")])
    rows = with_line_fields(df).select("rank_raw", "name", "category_raw", "time", "club").collect()
    assert [tuple(r) for r in rows] == [("abc", "", "", "", "")] * 2


@pytest.mark.parametrize(
    "token,expected",
    [
        ("01:02:03", "01:02:03"),
        ("1h02m03s", "01:02:03"),
        ("1h02mn03s", "01:02:03"),
        ("1hr02:03", "01:02:03"),
        ("42:10.55", "42:10:55"),
        ("12/05/1985", "12:05:1985"),
        ("1234567", "00:1234567:00"),
        ("1h02'03''", None),
        ("42'10\"", None),
    ],
)
def test_time_tokens(spark, token, expected):
    got = time_tokens(spark.createDataFrame([(token,)], "line string")).collect()
    assert ([r["time"] for r in got] or [None]) == [expected]


def test_short_time_token(spark):
    got = time_tokens(spark.createDataFrame([("42'10\"",)], "line string"), short_times=True).collect()
    assert [r["time"] for r in got] == ["00:42:10"]


@pytest.mark.parametrize(
    "name,expected",
    [
        ("16paris10.csv", ("paris", "16", "10")),
        ("15lyon05", ("lyon", "15", "05")),
        ("16bordeaux.csv", ("bordea", "16", "ux")),
        ("16millau100.csv", ("millau1", "16", "00")),
        ("2016nice21.csv", ("16nice", "20", "21")),
        ("16orléans10.csv", ("orléans", "16", "10")),
        ("16a+b10.csv", ("a+b", "16", "10")),
        ("16paris10.CSV", ("paris10.C", "16", "SV")),
        ("16le mans10.csv", None),
        ("paris10.csv", None),
        ("16a", None),
    ],
)
def test_race_key(spark, name, expected):
    k = spark.createDataFrame([(name,)], "f string").select(race_key(F.col("f")).alias("k")).first()["k"]
    assert (k["city"], k["year"], k["distance"]) == (expected or (None, None, None))
    assert k["valid"] == (expected is not None)
