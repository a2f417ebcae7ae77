"""The command line: listing, running a query, writing a report, rejecting a bad k."""

import os

import pytest

from stridekit.__main__ import main


def test_list(capsys):
    assert main(["list"]) == 0
    assert "top_races" in capsys.readouterr().out.split()


def test_query_and_report(spark, sf001, tmp_path):
    assert main(["query", "top_clubs", sf001, str(tmp_path / "q"), "k=3", "--local"]) == 0
    assert spark.read.parquet(str(tmp_path / "q")).count() == 3
    assert main(["report", "top_clubs", sf001, str(tmp_path / "r"), "k=2", "--local"]) == 0
    lines = [r[0] for r in spark.read.text(str(tmp_path / "r")).collect()]
    assert len(lines) == 2
    with pytest.raises(ValueError):
        main(["query", "top_clubs", sf001, str(tmp_path / "bad"), "k=two", "--local"])
    assert not os.path.exists(tmp_path / "bad")


def test_usage_on_bad_command():
    assert main(["nothing"]) == 2
