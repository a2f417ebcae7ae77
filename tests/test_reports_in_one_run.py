"""The six printed reports from made-up raw files."""

from stridekit.__main__ import main
from stridekit.plans.reports import REPORTS, report_lines
from tests.helpers import raw_lines

import pytest

FILES = {
    "20metz10.csv": ["1;ROI Ana;00:40:00;SENIOR;CLUB B", "2;LAC Bea;00:40:00;M JUNIOR;CLUB A"],
    "20lyon10.csv": ["1;ROI Ana;00:50:00;SENIOR;", "2;LAC Bea;01:10:00;SENIOR;CLUB A"],
    "20lyon21.csv": ["1;MER Clo;02:10:00;SENIOR;CLUB B"],
}
EXPECTED = {
    "top_races": ["10 - 1\tlyon;20;10 : 2", "21 - 1\tlyon;20;21 : 1"],
    "top_races_by_category": ["(10, JUNIOR) - 1\tmetz;20;10;JUNIOR : 1", "(10, SENIOR) - 1\tlyon;20;10;SENIOR : 2", "(10, SENIOR) - 2\tmetz;20;10;SENIOR : 1", "(21, SENIOR) - 1\tlyon;20;21;SENIOR : 1"],
    "top_performances": ["10 - 1\t10 : 00:40:00;LAC BEA", "10 - 2\t10 : 00:50:00;ROI ANA", "21 - 1\t21 : 02:10:00;MER CLO"],
    "top_performances_by_category": ["(10, ) - 1\t10; : 00:40:00;ROI ANA", "(10, ) - 2\t10; : 00:50:00;ROI ANA", "(21, ) - 1\t21; : 02:10:00;MER CLO"],
    "top_clubs": ["1\tCLUB A : 2"],
    "speed_histogram": ["(JUNIOR, 10, 0..60) : 1", "(SENIOR, 10, 0..60) : 2", "(SENIOR, 10, 60..120) : 1", "(SENIOR, 21, 120..240) : 1"],
}


def test_reports_are_written_in_order(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for name, lines in FILES.items():
        (tmp_path / "raw" / name).write_text("\n".join(lines) + "\n")
    assert main(["reports", str(tmp_path / "raw"), str(tmp_path / "out"), "2", "--local"]) == 0
    for report in REPORTS:
        parts = sorted((tmp_path / "out" / report).glob("part-*"))
        assert [line for p in parts for line in p.read_text().splitlines()] == EXPECTED[report], report


def test_k(spark):
    raw = raw_lines(spark, [(name, line) for name, lines in FILES.items() for line in lines])
    assert {r.report for r in report_lines(raw, 0).collect()} == {"speed_histogram"}
    with pytest.raises(ValueError):
        report_lines(raw, "2")
