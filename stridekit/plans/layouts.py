"""Text layouts of the results, one line per row, with the order the lines are written in.

``<TAB>`` below is a tab character. Groups are written in byte order of their text key, so
``120..+`` comes before ``60..120``; rankings follow their positions.

| Result | Line |
| --- | --- |
| race counts | ``city;yy;dd : n`` (with ``;category`` before `` : `` when by category) |
| race ranking | ``dd - pos<TAB>city;yy;dd : n`` or ``(dd, category) - pos<TAB>city;yy;dd;category : n`` |
| performance ranking | ``dd - pos<TAB>dd : time;name`` or ``(dd, category) - pos<TAB>dd;category : time;name`` |
| club ranking | ``pos<TAB>club : n`` |
| prediction | ``pct;category;dd : time`` |
| city population | ``country,city<TAB>population`` |
| points | ``id<TAB>Point2D.Double[x, y]`` |
| decade histogram | ``lo..hi<TAB>n`` |
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hms(seconds: Column) -> Column:
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600).cast("bigint"),
        F.floor(seconds % 3600 / 60).cast("bigint"),
        (seconds % 60).cast("bigint"),
    )


def point_text_lines(points: DataFrame) -> DataFrame:
    return points.select(F.col("id").alias("_order"), "line")


def race_count_lines(counts: DataFrame) -> DataFrame:
    key = ["city", "year", "distance"] + (["category"] if "category" in counts.columns else [])
    text = F.concat(F.concat_ws(";", *key), F.lit(" : "), F.col("participants").cast("string"))
    return counts.select(F.concat_ws(";", *key).alias("_order"), text.alias("line"))


def race_ranking_lines(ranking: DataFrame) -> DataFrame:
    by_cat = "category" in ranking.columns
    head = (
        F.format_string("(%s, %s) - %d", "distance", "category", "position") if by_cat
        else F.format_string("%s - %d", "distance", "position")
    )
    key = ["city", "year", "distance"] + (["category"] if by_cat else [])
    line = F.concat(head, F.lit("\t"), F.concat_ws(";", *key), F.lit(" : "), F.col("participants").cast("string"))
    order = F.concat_ws(";", "distance", *(["category"] if by_cat else []))
    return ranking.select(order.alias("_order"), F.col("position").alias("_pos"), line.alias("line"))


def performance_ranking_lines(ranking: DataFrame, time_col: str = "time_s") -> DataFrame:
    """Ranked times; a ``category`` column (group or label) is shown after the distance.
    Lines follow the ranking groups (distance, and category when it is one), then position."""
    by_cat = "category" in ranking.columns
    head = (
        F.format_string("(%s, %s) - %d", "distance", "category", "position") if by_cat
        else F.format_string("%s - %d", "distance", "position")
    )
    shown = F.concat_ws(";", "distance", *(["category"] if by_cat else []))
    line = F.concat(head, F.lit("\t"), shown, F.lit(" : "), _hms(F.col(time_col)), F.lit(";"), F.col("name"))
    grouped = list(ranking.columns[: ranking.columns.index("position")])
    return ranking.select(F.concat_ws(";", *grouped).alias("_order"), F.col("position").alias("_pos"), line.alias("line"))


def club_ranking_lines(ranking: DataFrame) -> DataFrame:
    line = F.format_string("%d\t%s : %d", "position", "club", "entries")
    return ranking.select(F.lit("").alias("_order"), F.col("position").alias("_pos"), line.alias("line"))


def prediction_lines(prediction: DataFrame) -> DataFrame:
    line = F.concat(
        F.col("pct").cast("string"), F.lit(";"), F.col("category"), F.lit(";"), F.col("distance"),
        F.lit(" : "), _hms(F.col("time_s")),
    )
    return prediction.select(F.lit("").alias("_order"), line.alias("line"))


def city_population_lines(cities: DataFrame) -> DataFrame:
    key = F.concat_ws(",", "country", "city")
    return cities.select(key.alias("_order"), F.concat(key, F.lit("\t"), F.col("population").cast("string")).alias("line"))


def decade_lines(hist: DataFrame) -> DataFrame:
    return hist.select(F.col("label").alias("_order"), F.format_string("%s\t%d", "label", "cities").alias("line"))


def ordered(lines: DataFrame) -> list[Column]:
    """Sort columns of a layout: byte order of the group key, then position if any."""
    cols = [F.col("_order")]
    if "_pos" in lines.columns:
        cols.append(F.col("_pos"))
    return cols
