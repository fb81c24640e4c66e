"""Monthly departures per station, kept current as new and re-issued trip files arrive.

The store is a folder with one sub-folder per batch and a log of finished batches. A batch leaves behind the
trips that it brought or changed, in what their versions are compared by, and the whole, small table of counts after
it. The next batch reads only these trips, never raw lines again: a trip it knows moves from its old row of counts
to its new one, and a trip that comes again unchanged alters nothing.

A batch counts once its line is in the log, which is the last thing written. After a stop before that, the
same lines can simply be given again. One batch is taken in at a time.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.plans.usage import VERSION_ORDER, latest_trips
from spokewise.schema import TRIPS_SCHEMA

LOG = "batch long, folder string"
COUNTS = "month date, start_station string, trips long"
#: What is kept of a trip's version: all that decides which one is the latest, down to the station, the last column that counts need.
VERSION = [c for c in VERSION_ORDER[: VERSION_ORDER.index("start_station") + 1] if c != "trip_id"]
_FIELDS = ", ".join(f"{c}: {TRIPS_SCHEMA[c].dataType.simpleString()}" for c in VERSION)
CHANGES = f"trip string, was struct<{_FIELDS}>, now struct<{_FIELDS}>"


def _batches(spark: SparkSession, store: str) -> list[str]:
    """Folders of the finished batches, oldest first."""
    try:
        log = spark.read.schema(LOG).parquet(f"{store}/log").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [f"{store}/{r.folder}" for r in sorted(log)]


def read_station_months(spark: SparkSession, store: str) -> DataFrame:
    """The stored counts ``(month, start_station, trips)`` after the last finished batch."""
    done = _batches(spark, store)
    if not done:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(f"{done[-1]}/counts")


def _keyed(trips: DataFrame) -> DataFrame:
    """One row per trip, in its latest version; trips without an id are known by all they hold."""
    whole = F.sha2(F.to_json(F.struct(*VERSION_ORDER)), 256)
    key = F.when(F.col("trip_id").isNull(), F.concat(F.lit("row "), whole)).otherwise(F.concat(F.lit("id "), "trip_id"))
    latest = latest_trips(trips.withColumn("trip_id", key), ["trip_id", *VERSION])
    return latest.select(F.col("trip_id").alias("trip"), F.struct(*VERSION).alias("now"))


def add_trips(trips: DataFrame, store: str) -> DataFrame:
    """Take a batch of canonical trips into the store and return the counts after it.

    Any split of the trips into batches, in any order and with repeats, leads to the same counts: one row per month of departure and
    station, over the latest version of each trip; trips without a start station don't count.
    """
    spark = trips.sparkSession
    done = _batches(spark, store)
    folder = f"batch-{len(done):06d}-{uuid.uuid4().hex[:12]}"
    new = _keyed(trips)
    if done:
        stored = spark.read.schema(CHANGES).parquet(*[f"{path}/trips" for path in done]).select("trip", "now")
        # Versions only get later, so the greatest stored one is the current one.
        known = stored.join(new.select("trip"), "trip", "left_semi").groupBy("trip").agg(F.max("now").alias("was"))
        new = new.join(known, "trip", "left").where("was is null or now > was")
    else:
        new = new.withColumn("was", F.lit(None).cast(f"struct<{_FIELDS}>"))
    new.select("trip", "was", "now").write.parquet(f"{store}/{folder}/trips")

    changes = spark.read.schema(CHANGES).parquet(f"{store}/{folder}/trips")

    def row(side: str, change: int):
        at = F.trunc(F.col(f"{side}.started_at"), "month").alias("month")
        return F.struct(at, F.col(f"{side}.start_station").alias("start_station"), F.lit(change).cast("long").alias("trips"))

    moved = changes.select(F.inline(F.array(row("now", 1), row("was", -1)))).where("start_station is not null")
    counts = read_station_months(spark, store).unionByName(moved).groupBy("month", "start_station").agg(F.sum("trips").alias("trips"))
    counts.where("trips != 0").write.parquet(f"{store}/{folder}/counts")
    spark.createDataFrame([(len(done), folder)], LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")
    return read_station_months(spark, store)
