"""City list lines ``Country,City,AccentCity,Region,Population,Latitude,Longitude``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.text import to_long
from stridekit.operators.projection import select_where
from stridekit.sources.tables import read_table


def parse_city_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines with a country, a city and an integer population; read them by position.

    Lines are split on ``,`` with no quoting, so a quoted name holding a comma shifts the
    later fields and the row is judged on the shifted field. The header (``Population``)
    and empty or non-numeric populations give no row.
    """
    split = lines.select(F.split(F.col(line_col), ",").alias("_f"))
    fields = split.select(*[F.get(F.col("_f"), i).alias(n) for i, n in ((0, "country"), (1, "city"), (4, "_pop"))])
    typed = fields.select("country", "city", to_long(F.col("_pop")).alias("population"))
    valid = (F.col("country") != "") & (F.col("city") != "") & F.col("population").isNotNull()
    return select_where(typed, valid, F.col("country"), F.col("city"), F.col("population"))


def read_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the ``city_lines`` table."""
    return parse_city_lines(read_table(spark, tables_dir, "city_lines"))


def read_city_text(spark: SparkSession, path: str) -> DataFrame:
    """Valid rows of city list text files."""
    return parse_city_lines(spark.read.text(path).withColumnRenamed("value", "line"))
