"""Streaming jobs: cleaning raw lines as files land, per-race counts, best-attended races,
and the within-radius share of a point stream.

Each ``start_*`` function starts a query and returns it; each ``run_*`` function runs
one over everything available (``trigger(availableNow=True)``) and waits. Each query
keeps its progress in ``checkpoint`` so that a restart continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridekit.plans.cleaning import CLEAN_COLUMNS, clean_results
from stridekit.plans.points import share_within
from stridekit.plans.races import RACE, participation, rank_races
from stridekit.sources.results import parse_result_lines
from stridekit.sources.tables import table_path
from stridekit.streaming.storage import append, fresh_run_dir

COUNT_SCHEMA = "city string, year string, distance string, participants bigint"


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """A Parquet file stream over the folder ``source``; files are taken oldest first.

    ``file_glob`` restricts the stream to matching file names (for example one table's
    file in a folder holding several tables).
    """
    sample = source if file_glob is None else f"{source.rstrip('/')}/{file_glob}"
    schema = spark.read.parquet(sample).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_stream(tables_dir: str, table: str) -> dict:
    """A table as the source of a stream, be it one Parquet file or a folder of them.

    Spark streams from folders or from patterns, so the table's name is written as a pattern
    that only this name matches.
    """
    return {"source": table_path(tables_dir, f"{{{table}}}")}


def trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_clean_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       file_glob: str | None = None) -> StreamingQuery:
    """Clean raw race lines as they land and append them to a Parquet table.

    The file sink records every committed micro-batch in its own log next to the data,
    so a batch replayed after a restart is never added twice.
    """
    raw = read_stream(spark, source, max_files_per_trigger, file_glob)
    clean = clean_results(raw.select("file_name", "line"))
    writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return trigger(writer, available_now).start(output)


def stream_clean_race_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw race lines as a stream; the result is the table the stream wrote."""
    run = fresh_run_dir(spark, "stream_clean_race_files")
    q = start_clean_stream(spark, output=f"{run}/out", checkpoint=f"{run}/checkpoint",
                           **table_stream(tables_dir, "race_files"))
    q.awaitTermination()
    return spark.read.parquet(f"{run}/out").select(*CLEAN_COLUMNS)


def start_participation_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                               available_now: bool = True, max_files_per_trigger: int | None = None,
                               file_glob: str | None = None) -> StreamingQuery:
    """Keep a table of per-race counts up to date from a stream.

    The running counts live in the query's state store (in ``checkpoint``); each micro-batch
    adds only the races whose count changed, with their new total, to ``table_dir``.
    ``race_counts`` reads the current count of every race.
    """
    counts = participation(parse_result_lines(read_stream(spark, source, max_files_per_trigger, file_glob)))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return trigger(writer.foreachBatch(lambda batch, _: append(batch, table_dir)), available_now).start()


def race_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current per-race counts of a participation stream's table."""
    return spark.read.schema(COUNT_SCHEMA).parquet(table_dir).groupBy(*RACE).agg(F.max("participants").alias("participants"))


def compact_race_counts(spark: SparkSession, table_dir: str, target_dir: str) -> None:
    """Write the counts of a stopped participation stream as a new table with one row per
    race. Start the stream again with its old checkpoint and ``target_dir``."""
    race_counts(spark, table_dir).write.parquet(target_dir)


def stream_race_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-race entrant counts maintained over a stream of the cleaned result lines."""
    run = fresh_run_dir(spark, "stream_race_participation")
    q = start_participation_stream(spark, table_dir=f"{run}/counts", checkpoint=f"{run}/checkpoint",
                                   **table_stream(tables_dir, "result_lines"))
    q.awaitTermination()
    return race_counts(spark, f"{run}/counts")


def stream_top_races(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best-attended races per distance over a stream of result lines: the stream
    keeps the per-race counts current and the ranking is taken from them."""
    run = fresh_run_dir(spark, "stream_top_races")
    q = start_participation_stream(
        spark, table_dir=f"{run}/counts", checkpoint=f"{run}/checkpoint",
        **table_stream(tables_dir, "result_lines"),
    )
    q.awaitTermination()
    return rank_races(race_counts(spark, f"{run}/counts"), k)


def start_radius_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str, r: float = 1.0,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        file_glob: str | None = None) -> StreamingQuery:
    """Keep the within-radius share of a point stream current.

    The running counts are the state of a global streaming aggregate; each micro-batch adds its
    one-row result to ``table_dir``, and ``current_share`` reads the latest.
    """
    running = share_within(read_stream(spark, source, max_files_per_trigger, file_glob), r)
    writer = running.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return trigger(writer.foreachBatch(lambda batch, _: append(batch, table_dir)), available_now).start()


def current_share(spark: SparkSession, table_dir: str) -> DataFrame:
    """The share over all points so far: the row with the largest total."""
    rows = spark.read.schema("inside bigint, total bigint, share double, area double").parquet(table_dir)
    latest = rows.agg(F.max_by(F.struct(*rows.columns), "total").alias("r")).where("r is not null")
    return latest.select("r.*")


def stream_share_within_radius(spark: SparkSession, tables_dir: str, r: float = 1.0) -> DataFrame:
    """The within-radius share kept current over a stream of the stored points."""
    run = fresh_run_dir(spark, "stream_share_within_radius")
    q = start_radius_stream(spark, table_dir=f"{run}/share", checkpoint=f"{run}/checkpoint", r=r,
                            **table_stream(tables_dir, "points"))
    q.awaitTermination()
    return current_share(spark, f"{run}/share")
