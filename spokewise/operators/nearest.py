"""Nearest place for each position, by a join on grid cells."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import METRES_PER_DEGREE, planar_metres
from spokewise.session import written

#: Widths of grid cells in degrees; the last one covers the globe.
CELLS = [4**i / 32 for i in range(8)]


def _cell(degrees: str, size: float) -> Column:
    # Limits keep cells of positions off the globe from running over.
    return F.greatest(F.least(F.floor(F.col(degrees) / size), F.lit(10**9)), F.lit(-(10**9)))


def nearest_places(points: DataFrame, places: DataFrame, area: str) -> DataFrame:
    """``(area, lat, lng, place, metres)``: the nearest place of the same area for each different point.

    ``points`` holds ``area, lat, lng`` and ``places`` also ``place``, all known. Distances are planar; ties go to the least
    ``place``. Points in an area without places are left out.

    A point meets the places in its own grid cell and the eight around it. If the nearest of them is closer than anything
    outside can be, the point is done; the others go on to cells four times as wide. So most points
    meet a few places only, and remote ones still find theirs, however far.
    """
    left, found = written(points.select(area, "lat", "lng").distinct(), "nearest-points"), []
    around = F.expr("flatten(transform(array(-1, 0, 1), y -> transform(array(-1, 0, 1), x -> struct(y, x))))")
    for size in CELLS:
        if left.isEmpty():
            break
        everything = size == CELLS[-1]
        grid = places.select(area, "place", F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), _cell("lat", size).alias("_y"), _cell("lng", size).alias("_x"))
        if everything:
            pairs = left.join(grid, area)
        else:
            grid = grid.select("*", F.explode(around).alias("_by")).withColumns({"_y": F.col("_y") + F.col("_by.y"), "_x": F.col("_x") + F.col("_by.x")})
            pairs = left.withColumns({"_y": _cell("lat", size), "_x": _cell("lng", size)}).join(grid, [area, "_y", "_x"])
        metres = planar_metres(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"))
        best = pairs.groupBy(area, "lat", "lng").agg(F.min(F.struct(metres.alias("metres"), "place")).alias("best"))
        # A place outside is a cell away at least; degrees of longitude are shortest at the far edge from the equator.
        safe = METRES_PER_DEGREE * size * F.cos(F.radians(F.least(F.abs("lat") + size / 2, F.lit(90.0))))
        done = written(best.where(F.lit(everything) | (F.col("best.metres") < safe)).select(area, "lat", "lng", "best.place", "best.metres"), "nearest-found")
        found.append(done)
        left = written(left.join(done, [area, "lat", "lng"], "left_anti"), "nearest-left")
    if not found:
        return left.select("*", F.lit(None).cast("string").alias("place"), F.lit(None).cast("double").alias("metres"))
    return reduce(DataFrame.unionByName, found)
