"""Count for every point how many others lie within a distance, without pairing crowded points.

Points are put into square cells about as wide as the distance, and neighbouring cells are
compared by the boxes around their points. Two boxes can lie within the distance as a whole (all
points of one count for those of the other), beyond it as a whole (none does), or neither. Only in
the last case are points compared, and where the cells hold too many of them, they are cut into
quarters first, whose pairs go through the same steps. Boxes are judged by the same arithmetic as
points, so counts are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.operators.standings import reuse

PAIRS_AT_ONCE = 10_000
CELL = ("level", "cx", "cy")


def _cells(places: DataFrame, level: int, side: float) -> DataFrame:
    """Places with the cell that holds them at a level; sides halve from level to level."""
    number = lambda c: F.floor(F.col(c) / F.lit(side / 2**level))
    return places.select("x", "y", "n", F.lit(level).alias("level"), number("x").alias("cx"), number("y").alias("cy"))


def _boxes(cells: DataFrame) -> DataFrame:
    edges = [f(c).alias(f"{f.__name__}_{c}") for c in "xy" for f in (F.min, F.max)]
    return cells.groupBy(*CELL).agg(F.struct(*edges, F.sum("n").alias("n"), F.count(F.lit(1)).alias("places")).alias("box"))


def _side(df: DataFrame, name: str) -> DataFrame:
    """Cells with their box as one column ``name`` and their numbers as ``name_cx, name_cy``."""
    return df.select(*[F.col(c).alias(f"{name}_{c}") for c in CELL[1:]], F.col("box").alias(name))


def _reach(axis: str) -> tuple[Column, Column]:
    """The least and the greatest distance along an axis between points of boxes a and b."""
    one, other = F.col(f"a.max_{axis}") - F.col(f"b.min_{axis}"), F.col(f"b.max_{axis}") - F.col(f"a.min_{axis}")
    return F.greatest(F.lit(0.0), -one, -other), F.greatest(F.abs(one), F.abs(other))


def count_neighbours(points: DataFrame, r: float, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``x, y, neighbours`` per distinct place of ``points`` (``x, y``, all finite): the points with
    ``dx * dx + dy * dy <= r * r``, those at the place itself included."""
    square = F.lit(float(r) * float(r))
    places = reuse(points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")))
    if r == 0:
        return places.withColumnRenamed("n", "neighbours")
    side = r * 1.001  # a little more, so that rounding never puts near points two cells apart
    cells = reuse(_cells(places, 0, side))
    boxes = reuse(_boxes(cells))
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    around = _side(boxes, "a").select("*", F.explode(steps).alias("s"))
    pairs = around.join(_side(boxes, "b"), (F.col("a_cx") + F.col("s.i") == F.col("b_cx")) & (F.col("a_cy") + F.col("s.j") == F.col("b_cy"))).drop("s")
    found, level = [], 0
    while True:
        (near_x, far_x), (near_y, far_y) = _reach("x"), _reach("y")
        kind = F.when(far_x * far_x + far_y * far_y <= square, "all").when(near_x * near_x + near_y * near_y > square, "none")
        many = F.col("a.places") * F.col("b.places") > pairs_at_once
        judged = reuse(pairs.withColumn("kind", kind.when(many, "many").otherwise("few")).where("kind <> 'none'"))
        whole = judged.where("kind = 'all'").groupBy("a_cx", "a_cy").agg(F.sum("b.n").alias("k"))
        here = cells.select("x", "y", "cx", "cy")
        found.append(here.join(whole, (F.col("cx") == F.col("a_cx")) & (F.col("cy") == F.col("a_cy"))).select("x", "y", "k"))
        few = judged.where("kind = 'few'").select("a_cx", "a_cy", "b_cx", "b_cy")
        others = cells.select(F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("n").alias("k"), F.col("cx").alias("_cx"), F.col("cy").alias("_cy"))
        close = here.join(few, (F.col("cx") == F.col("a_cx")) & (F.col("cy") == F.col("a_cy")))
        close = close.join(others, (F.col("_cx") == F.col("b_cx")) & (F.col("_cy") == F.col("b_cy")))
        dx, dy = F.col("x") - F.col("_x"), F.col("y") - F.col("_y")
        found.append(close.where(dx * dx + dy * dy <= square).select("x", "y", "k"))
        crowded = judged.where("kind = 'many'").select("a_cx", "a_cy", "b_cx", "b_cy")
        if crowded.isEmpty():
            break
        level += 1
        cells = reuse(_cells(places, level, side))
        quarters = reuse(_boxes(cells))
        parent = lambda name, c: F.floor(F.col(f"{name}_{c}") / 2)
        one, other = (_side(quarters, name).select("*", parent(name, "cx").alias(f"_{name}x"), parent(name, "cy").alias(f"_{name}y")) for name in "ab")
        crowded = crowded.toDF("_cax", "_cay", "_cbx", "_cby")
        pairs = crowded.join(one, (F.col("_cax") == F.col("_ax")) & (F.col("_cay") == F.col("_ay")))
        pairs = pairs.join(other, (F.col("_cbx") == F.col("_bx")) & (F.col("_cby") == F.col("_by")))
        pairs = pairs.select("a_cx", "a_cy", "a", "b_cx", "b_cy", "b")
    return reduce(DataFrame.union, found).groupBy("x", "y").agg(F.sum("k").alias("neighbours"))
