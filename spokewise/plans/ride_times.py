"""Ride-time percentiles from stored sketches, which merge over any span of months without reading trips again."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import signed_seconds
from spokewise.plans.usage import latest_trips

#: Size of a sketch. Percentiles are off by less than half a percentage point of rank, and exact for groups of fewer trips than this.
SKETCH_SIZE = 800


def ride_time_sketches(trips: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``(month, station, sketch)``: the signed ride seconds of each month's departures, in a few kilobytes per row.

    Counts the latest version of each trip; trips without a start station or without both times don't count. Sketches
    are built where trips are read and merged on the way, so a busy station is no burden.
    """
    rows = latest_trips(trips).select(
        F.trunc(F.to_date("started_at"), "month").alias("month"), F.col("start_station").alias("station"), signed_seconds().alias("seconds")
    )
    return rows.dropna().groupBy("month", "station").agg(F.kll_sketch_agg_bigint("seconds", size).alias("sketch"))


def ride_time_percentiles(sketches: DataFrame, spans: Sequence[str] = ("month", "quarter", "year"), ranks: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """``(span, since, station, trips, minutes)`` from stored sketches: ride minutes at each of ``ranks``, per station and calendar span."""
    each = F.array(*[F.struct(F.lit(span).alias("span"), F.trunc("month", span).alias("since")) for span in spans])
    merged = sketches.select("station", "sketch", F.inline(each)).groupBy("span", "since", "station").agg(F.expr("kll_merge_agg_bigint(sketch)").alias("sketch"))
    seconds = F.kll_sketch_get_quantile_bigint("sketch", F.array(*[F.lit(float(r)) for r in ranks]))
    return merged.select("span", "since", "station", F.kll_sketch_get_n_bigint("sketch").alias("trips"), F.transform(seconds, lambda s: s / 60.0).alias("minutes"))
