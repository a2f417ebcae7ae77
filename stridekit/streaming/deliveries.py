"""Streams over race files as they land: lines per month, late ones set aside, and personal bests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridekit.functions.race_keys import race_key
from stridekit.functions.text import java_trim
from stridekit.operators.standings import reuse
from stridekit.plans.cleaning import clean_results
from stridekit.sources.results import with_measures
from stridekit.streaming.jobs import read_stream, table_stream, trigger
from stridekit.streaming.storage import append, fresh_run_dir

DAY = 86_400_000_000
RUN = ("name", "distance")
MONTH_SCHEMA = "month date, lines bigint, late_lines bigint"
BEST_SCHEMA = "name string, distance string, file_modified timestamp, best_s bigint, previous_s bigint"


def is_late(days: int) -> Column:
    """Whether a line landed ``days`` or more after the end of its season, the year (UTC) in its
    file's race key. Lines of files without a key are never late."""
    season = 2000 + race_key(F.col("file_name"))["year"].try_cast("int")
    end = F.unix_date(F.make_date(season + 1, F.lit(1), F.lit(1))).cast("bigint")
    return F.coalesce(F.unix_micros("file_modified") >= (end + days) * DAY, F.lit(False))


def monthly_lines(raw: DataFrame, days: int = 30) -> DataFrame:
    """``month, lines, late_lines`` per calendar month (UTC) in which lines landed."""
    day = F.date_from_unix_date(F.expr(f"int(unix_micros(file_modified) div {DAY} - int(unix_micros(file_modified) % {DAY} < 0))"))
    tagged = raw.select(F.trunc(day, "month").alias("month"), is_late(days).alias("late"))
    return tagged.groupBy("month").agg(F.count_if(~F.col("late")).alias("lines"), F.count_if("late").alias("late_lines"))


def start_monthly_stream(spark: SparkSession, source: str, table_dir: str, late_dir: str, checkpoint: str, days: int = 30,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         file_glob: str | None = None) -> list[StreamingQuery]:
    """Keep the monthly counts in ``table_dir`` current and write late lines, with file name and
    landing time, to ``late_dir``. Each of the two queries has its own progress in ``checkpoint``."""
    raw = read_stream(spark, source, max_files_per_trigger, file_glob)
    late = raw.where(is_late(days)).select("file_name", "file_modified", "line")
    late = late.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/late")
    counts = monthly_lines(raw, days).writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/counts")
    counts = counts.foreachBatch(lambda batch, _: append(batch, table_dir))
    return [trigger(late, available_now).start(late_dir), trigger(counts, available_now).start()]


def month_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current counts of a monthly stream's table."""
    rows = spark.read.schema(MONTH_SCHEMA).parquet(table_dir)
    return rows.groupBy("month").agg(F.max("lines").alias("lines"), F.max("late_lines").alias("late_lines"))


def stream_monthly_deliveries(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Lines that landed in each month, and those that came after their season had closed."""
    run = fresh_run_dir(spark, "stream_monthly_deliveries")
    for query in start_monthly_stream(spark, table_dir=f"{run}/months", late_dir=f"{run}/late", checkpoint=f"{run}/checkpoint", days=days,
                                      **table_stream(tables_dir, "race_files")):
        query.awaitTermination()
    return month_counts(spark, f"{run}/months")


def add_records(batch: DataFrame, table_dir: str) -> None:
    """Append to ``table_dir`` the raw lines' times that are the first or the best so far of a runner
    at a distance; ``previous_s`` is the best before, or null for a first result.

    Only such times can matter to later ones, so the table is all that has to be remembered. It is
    read for the runners of this batch, whose times are first reduced to one per landing. A batch
    that is run again adds the same rows again, and ``read_bests`` counts them once.
    """
    results = with_measures(clean_results(batch, keep=("file_modified",)))
    timed = results.where(F.col("time_s").isNotNull() & (java_trim(F.col("name")) != ""))
    fastest = reuse(timed.groupBy(*RUN, "file_modified").agg(F.min("time_s").alias("best_s")))
    known = batch.sparkSession.read.schema(BEST_SCHEMA).parquet(table_dir).join(fastest.select(*RUN).distinct(), list(RUN), "left_semi")
    both = fastest.withColumn("new", F.lit(True)).union(known.select(*RUN, "file_modified", "best_s", F.lit(False)))
    both = both.groupBy(*RUN, "file_modified").agg(F.min("best_s").alias("best_s"), F.max("new").alias("new"))
    before = Window.partitionBy(*RUN).orderBy("file_modified").rowsBetween(Window.unboundedPreceding, -1)
    records = both.withColumn("previous_s", F.min("best_s").over(before)).where("new and (previous_s is null or best_s < previous_s)")
    append(records.drop("new"), table_dir)


def start_bests_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None, file_glob: str | None = None) -> StreamingQuery:
    """Keep the table of records in ``table_dir`` current as raw lines land, in the order of
    ``file_modified``."""
    append(spark.createDataFrame([], BEST_SCHEMA), table_dir)
    raw = read_stream(spark, source, max_files_per_trigger, file_glob)
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: add_records(batch, table_dir))
    return trigger(writer, available_now).start()


def read_bests(spark: SparkSession, table_dir: str) -> DataFrame:
    """A row for each time a runner beat their own best at a distance."""
    return spark.read.schema(BEST_SCHEMA).parquet(table_dir).where("previous_s is not null").distinct()


def stream_personal_bests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each time a runner beat their own best at a distance, as the race files landed."""
    run = fresh_run_dir(spark, "stream_personal_bests")
    start_bests_stream(spark, table_dir=f"{run}/bests", checkpoint=f"{run}/checkpoint", **table_stream(tables_dir, "race_files")).awaitTermination()
    return read_bests(spark, f"{run}/bests")
