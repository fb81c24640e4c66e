"""Which bikes to move back each day: from stations that filled up to stations that ran out, over the shortest total distance.

Trips are summed to one row per day and station before days are gathered. A day then holds at most one row per
station of the city, however many trips it had, and days are planned side by side.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import METRES_PER_DEGREE, planar_metres
from spokewise.plans.usage import latest_trips


def _first_tree(cost: np.ndarray, spare: list[int], need: list[int]) -> dict[tuple[int, int], int]:
    """A plan that takes the cheapest pairs first. Its pairs link all rows and columns without a circle."""
    spare, need, cols, found = [*spare], [*need], len(need), {}
    for at in np.argsort(cost, axis=None, kind="stable").tolist():
        i, j = divmod(at, cols)
        if spare[i] and need[j]:
            found[i, j] = n = min(spare[i], need[j])
            spare[i] -= n
            need[j] -= n
            if len(found) == len(spare) + cols - 1:
                break
    return found


def cheapest_moves(cost: np.ndarray, spare: np.ndarray, need: np.ndarray) -> np.ndarray:
    """How many bikes go from each row to each column at the least total ``cost``; ``spare`` and ``need`` are positive and have one sum.

    This is the simplex method for transport. The pairs in use form a tree over rows and columns. ``price`` makes each of them cost
    nothing; while another pair costs less than nothing, bikes shift to it around the circle that it closes, until a pair runs empty.
    """
    rows, cols = cost.shape
    # Bikes are counted in small parts and every row gets one part more, so that no two pairs run empty at once and no step is in vain.
    unit = 2 * rows + 2
    parts = [int(n) * unit for n in need]
    parts[-1] += rows
    moved = _first_tree(cost, [int(n) * unit + 1 for n in spare], parts)
    near: list[set[int]] = [set() for _ in range(rows + cols)]
    for i, j in moved:
        near[i].add(rows + j)
        near[rows + j].add(i)
    parent, depth, price = [-1] * (rows + cols), [0] * (rows + cols), np.zeros(rows + cols)

    def hang(top: int, above: int) -> list[int]:
        """Hang the part of the tree that begins with ``top`` below ``above``, and list its nodes."""
        parent[top], depth[top] = above, depth[above] + 1 if above >= 0 else 0
        found = [top]
        for x in found:
            for y in near[x]:
                if y != parent[x]:
                    parent[y], depth[y] = x, depth[x] + 1
                    found.append(y)
        return found

    for x in hang(0, -1)[1:]:
        y = parent[x]
        price[x] = (cost[x, y - rows] if x < rows else cost[y, x - rows]) - price[y]
    least, block, start, idle = -1e-11 * max(float(cost.max()), 1e-9), max(1, 2048 // cols), 0, 0
    while idle < rows:
        stop = min(start + block, rows)
        left = cost[start:stop] - price[start:stop, None] - price[rows:]
        i, j = divmod(int(left.argmin()), cols)
        gain = float(left[i, j])
        if gain >= least:
            idle += stop - start
            start = stop % rows
            continue
        idle, i = 0, i + start
        # The circle: up from both ends to where they meet. Every second pair gives bikes to its neighbours.
        ups: tuple[list[int], list[int]] = ([i], [rows + j])
        while ups[0][-1] != ups[1][-1]:
            way = ups[depth[ups[0][-1]] < depth[ups[1][-1]]]
            way.append(parent[way[-1]])
        gives, takes = [], [(i, j)]
        for way in ups:
            for k, (x, y) in enumerate(zip(way, way[1:])):
                (takes if k % 2 else gives).append((x, y - rows) if x < rows else (y, x - rows))
        out = min(gives, key=moved.__getitem__)
        n, moved[i, j] = moved[out], 0
        for pair in takes:
            moved[pair] += n
        for pair in gives:
            moved[pair] -= n
        del moved[out]
        a, b = out[0], rows + out[1]
        near[a].remove(b)
        near[b].remove(a)
        near[i].add(rows + j)
        near[rows + j].add(i)
        # The end of the new pair that lost its way to the root now hangs below the other end.
        below = a if parent[a] == b else b
        top, above = (i, rows + j) if below in ups[0][:-1] else (rows + j, i)
        cut = np.array(hang(top, above))
        price[cut] += np.where((cut < rows) == (top < rows), gain, -gain)
    moves = np.zeros(cost.shape, dtype=np.int64)
    for pair, n in moved.items():
        moves[pair] = (n + rows + 1) // unit
    return moves


def _plan_day(day: pd.DataFrame) -> pd.DataFrame:
    """The moves of one day, given ``(day, station, lat, lng, gained)`` for its stations."""
    day = day.sort_values("station")
    full, short = day[day["gained"] > 0], day[day["gained"] < 0]
    lat, lng = ([x[c].to_numpy() for x in (full, short)] for c in ("lat", "lng"))
    middle = np.radians((lat[0][:, None] + lat[1]) / 2)
    metres = METRES_PER_DEGREE * np.hypot((lng[1] - lng[0][:, None]) * np.cos(middle), lat[1] - lat[0][:, None])
    moves = cheapest_moves(metres, full["gained"].to_numpy(), -short["gained"].to_numpy())
    i, j = np.nonzero(moves)
    return pd.DataFrame({
        "day": day["day"].iloc[0], "from_station": full["station"].to_numpy()[i], "to_station": short["station"].to_numpy()[j], "bikes": moves[i, j],
        "from_lat": lat[0][i], "from_lng": lng[0][i], "to_lat": lat[1][j], "to_lng": lng[1][j],
    })


def rebalancing_plan(trips: DataFrame) -> DataFrame:
    """Bikes to move per day and pair of stations, so that every station ends the day with as many bikes as it began.

    Counts the latest version of each trip, on the day it started, if both stations have a position: the greatest latitude and the greatest
    longitude of trips that start there. Each day's total of bikes times metres is the least possible. A day on which every station
    gained as many bikes as it lost has no rows.
    """
    places = trips.where("start_station is not null").groupBy(F.col("start_station").alias("station")).agg(
        F.max("start_lat").alias("lat"), F.max("start_lng").alias("lng")
    ).where("lat is not null and lng is not null")
    flows = latest_trips(trips).where("start_station != end_station").groupBy(
        F.to_date("started_at").alias("day"), "start_station", "end_station"
    ).agg(F.count(F.lit(1)).alias("n"))
    for end in ("start_station", "end_station"):
        flows = flows.join(places.select(F.col("station").alias(end)), end, "left_semi")
    sides = F.array(
        F.struct(F.col("start_station").alias("station"), (-F.col("n")).alias("gained")), F.struct(F.col("end_station").alias("station"), F.col("n").alias("gained"))
    )
    gained = flows.where("day is not null").select("day", F.inline(sides)).groupBy("day", "station").agg(F.sum("gained").alias("gained"))
    known = gained.where("gained != 0").join(places, "station").select("day", "station", "lat", "lng", "gained")
    plan = known.groupBy("day").applyInPandas(
        _plan_day, "day date, from_station string, to_station string, bikes long, from_lat double, from_lng double, to_lat double, to_lng double"
    )
    metres = planar_metres(F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng"))
    return plan.select("day", "from_station", "to_station", "bikes", metres.alias("metres"))
