"""Writing results as text: ordered line files and single-file reports.

Every write needs a path that doesn't exist yet and fails otherwise, so no output is ever
replaced, removed or added to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, order: Sequence[Column | str] = ("line_no",), line_col: str = "line") -> None:
    """Write ``line_col`` as text files, globally ordered by ``order``.

    The sort range-partitions the rows, so part files follow each other in order and no
    task has to hold the whole output.
    """
    lines.orderBy(*order).select(line_col).write.text(path)


def write_report(lines: DataFrame, path: str, order: Sequence[Column | str] = ("line_no",), line_col: str = "line") -> None:
    """Write a small report (an aggregate's output) as one ordered text file."""
    lines.coalesce(1).sortWithinPartitions(*order).select(line_col).write.text(path)


def write_grouped(df: DataFrame, path: str, partition_cols: Sequence[str], sort_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Write a table grouped by key: one folder per ``partition_cols`` value, rows sorted
    by ``sort_cols`` inside each file.

    The rows are range-partitioned on the partition and sort columns together, so one hot
    key is split across several tasks (and files) instead of landing in one.
    """
    keys = [*partition_cols, *sort_cols]
    arranged = df.repartitionByRange(*[F.col(c) for c in keys]).sortWithinPartitions(*keys)
    arranged.write.partitionBy(*partition_cols).format(fmt).save(path)


def write_results(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write cleaned result rows grouped by race key.

    ``parquet`` (or any other table format): folders per year and distance, rows sorted by
    city (then time and name, which lets one very large race be split across writers). ``text``: the cleaned-line layout ``city;yy;dd;<TAB>time;category;rank;name;club;``
    in race-key order. Repeated rows are kept.
    """
    if fmt == "text":
        line = F.concat(
            F.concat_ws(";", "city", "year", "distance"), F.lit(";\t"),
            F.concat_ws(";", "time", "category_raw", "rank_raw", "name", "club"), F.lit(";"),
        )
        lines = df.select(F.concat_ws(";", "city", "year", "distance").alias("_race"), line.alias("line"))
        write_lines(lines, path, order=[F.concat(F.col("_race"), F.lit(";")), F.col("line")])
    else:
        write_grouped(df, path, ["year", "distance"], ["city", "time", "name"], fmt)
