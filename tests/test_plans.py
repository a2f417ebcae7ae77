"""Physical plan checks: no Python in the hot path, early group limits, pruned scans."""

from stridekit.plans import cleaning, races


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_udfs(spark, sf001):
    for df in (cleaning.clean_race_files(spark, sf001), races.top_races(spark, sf001), races.speed_histogram(spark, sf001)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_uses_window_group_limit(spark, sf001):
    for df in (races.top_races(spark, sf001), races.top_performances_ties_break(spark, sf001)):
        assert "WindowGroupLimit" in optimized(df)


def test_scan_reads_only_needed_columns(spark, sf001):
    scans = [line for line in plan_text(cleaning.clean_race_files(spark, sf001)).split("\n") if "FileScan" in line]
    assert scans and all("file_modified" not in line for line in scans)
    scans = [line for line in plan_text(races.top_performances(spark, sf001)).split("\n") if "FileScan" in line]
    assert scans and all("[line#" in line for line in scans)
