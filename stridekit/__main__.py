"""Command line: ``python -m stridekit <command> ...``.

Commands:
    clean INPUT OUTPUT                 clean every raw result file of INPUT into OUTPUT/clean
    clean-short-times INPUT OUTPUT     the same, also accepting times such as 42:10
    consolidate INPUT OUTPUT           write each result once into OUTPUT/consolidated: newest file versions, no copies
    top-races INPUT OUTPUT K           clean, then write the K best-attended races per distance
    cleaned-text INPUT OUTPUT          clean, then write the cleaned lines as text in race-key order
    reports INPUT OUTPUT [K]           clean, then write all six printed reports, each to its own folder
    cities INPUT OUTPUT                one text line per city from city list files; prints the counters
    query NAME TABLES OUTPUT [k=v ...] run a named query over a folder of tables, write Parquet
    report NAME TABLES OUTPUT [k=v ...] the same, written as the query's ordered text lines
    list                               list the named queries

OUTPUT of query and report, and what top-races, cleaned-text and cities write, must be new; nothing
is replaced. Each run of clean and consolidate adds a folder run=...; the newest with a _SUCCESS file counts.

Add --local to run on this machine instead of the session of spark-submit.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from stridekit.plans.catalog import QUERIES
from stridekit.plans.jobs import (
    parse_k,
    run_city_population,
    run_clean,
    run_clean_and_top_races,
    run_cleaned_text,
    run_consolidate,
    run_report,
)
from stridekit.plans.reports import run_reports
from stridekit.session import local_session


def _param(fn, key: str, value: str):
    default = inspect.signature(fn).parameters[key].default
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return parse_k(value)
    if isinstance(default, float):
        return float(value)
    return value


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    cmd, args = argv[0], argv[1:]
    if cmd == "list":
        print("\n".join(sorted(QUERIES)))
        return 0
    spark = local_session() if "--local" in args else SparkSession.builder.getOrCreate()
    args = [a for a in args if a != "--local"]
    if cmd in ("clean", "clean-short-times") and len(args) == 2:
        run_clean(spark, args[0], args[1], short_times=cmd == "clean-short-times")
    elif cmd == "consolidate" and len(args) == 2:
        run_consolidate(spark, *args)
    elif cmd == "top-races" and len(args) == 3:
        run_clean_and_top_races(spark, args[0], args[1], args[2])
    elif cmd == "cleaned-text" and len(args) == 2:
        run_cleaned_text(spark, args[0], args[1])
    elif cmd == "reports" and len(args) in (2, 3):
        run_reports(spark, *args)
    elif cmd == "cities" and len(args) == 2:
        print(run_city_population(spark, args[0], args[1]))
    elif cmd == "report" and len(args) >= 3:
        fn = QUERIES[args[0]]
        kwargs = {k: _param(fn, k, v) for k, v in (a.split("=", 1) for a in args[3:])}
        run_report(spark, args[0], args[1], args[2], **kwargs)
    elif cmd == "query" and len(args) >= 3:
        fn = QUERIES[args[0]]
        params = dict(a.split("=", 1) for a in args[3:])
        kwargs = {k: _param(fn, k, v) for k, v in params.items()}
        fn(spark, args[1], **kwargs).write.parquet(args[2])
    else:
        print(__doc__, file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
