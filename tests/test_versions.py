"""Corrections, history and deliveries of re-sent files. All files, runners and times are invented."""

from datetime import datetime

from stridekit.plans.versions import corrections, deliveries, history

NAME = "20metz10.csv"
JANUARY, MARCH, APRIL, MAY = (datetime(2021, m, 5, 8) for m in (1, 3, 4, 5))


def raw(spark, rows):
    return spark.createDataFrame(rows, "file_name string, file_modified timestamp, line string")


def sent(spark):
    """Ana's time is corrected, Bea is listed twice and then once, and one version has no results."""
    ana, faster, bea = "1;ROI Ana;00:40:00;SENIOR", "1;ROI Ana;00:39:00;SENIOR", "2;LAC Bea;00:45:00;JUNIOR;CLUB"
    versions = [(JANUARY, [ana, bea, bea]), (MARCH, [faster, bea]), (APRIL, ["no results yet"]), (MAY, [faster])]
    rows = [(NAME, at, line) for at, lines in versions for line in lines]
    return raw(spark, rows + [("21metz10.csv", JANUARY, ana), ("notes.txt", JANUARY, ana), ("notes.txt", MARCH, bea)])


def test_corrections(spark):
    found = {(r.file_modified, r["name"], r.time, r.change) for r in corrections(sent(spark)).collect()}
    assert found == {
        (MARCH, "ROI ANA", "00:40:00", -1),
        (MARCH, "ROI ANA", "00:39:00", 1),
        (MARCH, "LAC BEA", "00:45:00", -1),
        (APRIL, "ROI ANA", "00:39:00", -1),
        (APRIL, "LAC BEA", "00:45:00", -1),
        (MAY, "ROI ANA", "00:39:00", 1),
    }


def test_history(spark):
    found = {(r["name"], r.time, r.copies, r.valid_from, r.valid_to) for r in history(sent(spark)).where("file_name = '20metz10.csv'").collect()}
    assert found == {
        ("ROI ANA", "00:40:00", 1, JANUARY, MARCH),
        ("ROI ANA", "00:39:00", 1, MARCH, APRIL),
        ("ROI ANA", "00:39:00", 1, MAY, None),
        ("LAC BEA", "00:45:00", 2, JANUARY, MARCH),
        ("LAC BEA", "00:45:00", 1, MARCH, APRIL),
    }


def test_deliveries_end_before_a_pause(spark):
    at = lambda hour, minute, day=1: datetime(1969 if day == 31 else 2021, 12 if day == 31 else 1, day, hour, minute)
    rows = [("a", at(8, 0), ""), ("b", at(13, 59), ""), ("b", at(13, 59), ""), ("a", at(19, 59), ""), ("old", at(23, 0, 31), "")]
    found = {(r.file_name, r.file_modified): (r.delivery_start, r.delivery_end, r.versions, r.lines) for r in deliveries(raw(spark, rows)).collect()}
    assert found == {
        ("a", at(8, 0)): (at(8, 0), at(13, 59), 2, 1),
        ("b", at(13, 59)): (at(8, 0), at(13, 59), 2, 2),
        ("a", at(19, 59)): (at(19, 59), at(19, 59), 1, 1),
        ("old", at(23, 0, 31)): (at(23, 0, 31), at(23, 0, 31), 1, 1),
    }


def test_no_files(spark):
    for job in (corrections, history, deliveries):
        assert job(raw(spark, [])).count() == 0
