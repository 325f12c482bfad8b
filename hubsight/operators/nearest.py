"""The nearest of many points for each of many places, without comparing all pairs.

The points lie in a pyramid of grid cells: four by four cells of a level make
one of the level above, up to a single cell that holds them all.  Every place
comes down the pyramid, and on each level it looks only into cells that may
hold its nearest point: a cell stays out if even its closest corner is farther
than the farthest corner of another cell, for that one holds a nearer point.
A few cells a place are left at any distance, so a place far from all points
costs no more than one among them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubsight.session import stored

#: Side of the smallest cells, in the unit of the coordinates.
SMALLEST_CELL = 250.0
#: Cells along a side that make one cell of the level above.
FAN = 4
#: Distances closer than this are told apart only between points, not between cells.
ROUNDING = 1e-6


def _boxes(cells: DataFrame, size: int) -> DataFrame:
    """Cells ``size`` times as large, with the rectangle around their points and the cell above."""
    return (cells.groupBy(F.floor(F.col("cx") / size).alias("cx"), F.floor(F.col("cy") / size).alias("cy"))
            .agg(F.min("x0").alias("x0"), F.min("y0").alias("y0"), F.max("x1").alias("x1"), F.max("y1").alias("y1"))
            .select("*", F.floor(F.col("cx") / FAN).alias("above_x"), F.floor(F.col("cy") / FAN).alias("above_y")))


def nearest_points(places: DataFrame, points: DataFrame, smallest_cell: float = SMALLEST_CELL) -> DataFrame:
    """``(place, point, distance)`` for ``places (place, px, py)`` and ``points (point, x, y)``.

    Of points at the same coordinates, and of others at the same distance, the
    smallest takes it.  Rows with a null or infinite coordinate are left out,
    and without points the result is empty.
    """
    def located(rows: DataFrame, *names: str) -> DataFrame:
        return rows.filter(" and ".join(f"abs({n}) < double('infinity')" for n in names))

    single = located(points, "x", "y").groupBy("x", "y").agg(F.min("point").alias("point"))
    x0, y0, x1, y1 = single.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if x0 is None:
        nothing = F.lit(None)
        return places.select("place", nothing.cast(points.schema["point"].dataType).alias("point"),
                             nothing.cast("double").alias("distance")).limit(0)
    placed = stored(single.select("*", F.floor((F.col("x") - x0) / smallest_cell).alias("cx"),
                                  F.floor((F.col("y") - y0) / smallest_cell).alias("cy")), "nearest_points")
    cells = placed.select("cx", "cy", F.col("x").alias("x0"), F.col("y").alias("y0"), F.col("x").alias("x1"), F.col("y").alias("y1"))
    cells_a_side = max(x1 - x0, y1 - y0) // smallest_cell + 1
    levels = math.ceil(math.log(cells_a_side, FAN) - 1e-9) if cells_a_side > 1 else 0

    zero = F.lit(0).cast("long")
    looking = located(places, "px", "py").select("place", "px", "py", zero.alias("cx"), zero.alias("cy"))
    aside = F.greatest(F.col("x0") - F.col("px"), F.col("px") - F.col("x1"), F.lit(0.0))
    above = F.greatest(F.col("y0") - F.col("py"), F.col("py") - F.col("y1"), F.lit(0.0))
    farthest = F.hypot(F.greatest(F.col("px") - F.col("x0"), F.col("x1") - F.col("px")),
                       F.greatest(F.col("py") - F.col("y0"), F.col("y1") - F.col("py")))
    for level in reversed(range(levels)):
        below = _boxes(cells, FAN ** level)
        seen = looking.withColumnsRenamed({"cx": "above_x", "cy": "above_y"}).join(below, ["above_x", "above_y"])
        reach = F.min(farthest).over(Window.partitionBy("place"))
        looking = (seen.select("place", "px", "py", "cx", "cy", F.hypot(aside, above).alias("closest"), reach.alias("reach"))
                   .filter(F.col("closest") <= F.col("reach") + ROUNDING).drop("closest", "reach"))
    distance = F.hypot(F.col("x") - F.col("px"), F.col("y") - F.col("py"))
    best = looking.join(placed, ["cx", "cy"]).groupBy("place").agg(F.min(F.struct(distance.alias("distance"), "point")).alias("best"))
    return best.select("place", "best.point", "best.distance")
