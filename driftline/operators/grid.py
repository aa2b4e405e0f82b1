"""An index of areas by grid cells, so that a point meets only the areas near it.

An area is entered once, in the cell of its lowest corner, at the level whose cells are at least four
times as wide as the area. A point looks up its own cell on each level in use and, near the lower edges
of a cell, those before it. Points and areas of a cell meet in one group; crowded cells are divided.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.operators.materialize import materialize

#: Levels are powers of two of a degree, this far apart.
STEP, SMALLEST, LARGEST = 3, -24, 999
#: Points that meet the areas of a cell in one group.
CROWD = 500_000
CELL = ["_level", "_x", "_y"]


def _cell(value: Column, level: Column) -> Column:
    return F.floor(value / F.pow(F.lit(2.0), level + 2))


def meet_nearby(points: DataFrame, areas: DataFrame, lon: str, lat: str, bounds: str, apart: str, together: str,
                combine: Callable, schema: str) -> DataFrame:
    """What ``combine`` makes of groups of ``points`` and the ``areas`` near them, both as pandas tables.

    ``bounds`` is a struct of min_lon, max_lon, min_lat and max_lat. Each area meets all points within its
    bounds, each of them once, in one group or several. Points that agree in both columns ``apart`` and
    ``together`` are always in the same group; those that agree in ``apart`` alone are, unless they are too many.
    """
    b = F.col(bounds)
    width = F.greatest(b["max_lon"] - b["min_lon"], b["max_lat"] - b["min_lat"])
    level = F.coalesce(F.ceil(F.log2(width) / STEP) * STEP, F.lit(SMALLEST))
    placed = areas.withColumn("_level", F.greatest(F.lit(SMALLEST), F.least(F.lit(LARGEST), level)).cast("int"))
    placed = placed.withColumns({"_x": _cell(b["min_lon"], F.col("_level")), "_y": _cell(b["min_lat"], F.col("_level"))}).drop(bounds)
    levels = sorted(r[0] for r in placed.select("_level").distinct().collect())
    looked_up = points.withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    for value, name in ((F.col(lon), "_x"), (F.col(lat), "_y")):
        reach = F.pow(F.lit(2.0), F.col("_level")) * 1.001
        cells = F.array(_cell(value, F.col("_level")), _cell(value - reach, F.col("_level")))
        looked_up = looked_up.withColumn(name, F.explode(F.array_distinct(cells)))

    used = looked_up.join(placed.select(*CELL).distinct(), CELL, "left_semi")
    parts = F.ceil(F.count(F.lit(1)) / CROWD)
    crowds = used.groupBy(*CELL).agg(parts.alias("_parts"), F.ceil(parts / F.approx_count_distinct(apart)).alias("_shares"))
    crowds = materialize(crowds, "crowded_cells")
    share = F.pmod(F.xxhash64(together), F.col("_shares"))
    left = looked_up.join(crowds, CELL).withColumn("_part", F.pmod(F.xxhash64(F.col(apart), share), F.col("_parts")))
    right = placed.join(crowds, CELL).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    left, right = (side.drop("_parts", "_shares").groupBy(*CELL, "_part") for side in (left, right))
    return left.cogroup(right).applyInPandas(combine, schema)
