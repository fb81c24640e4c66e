"""Stored table, partition overwrite, export round trip and streaming ingest."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from helpers import trip, trips_df
from spokewise import jobs
from spokewise.functions.measures import signed_seconds
from spokewise.schema import TRIPS_COLUMNS, TRIPS_SCHEMA
from spokewise.sources import trip_store
from spokewise.streaming.trip_stream import stream_trip_files


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_write_read_and_overwrite_years(spark, data_root):
    data = f"{data_root}/sf0.001"
    trips = jobs.trips(spark, data)
    path = tempfile.mkdtemp(prefix="trips-") + "/t"
    stale = trips.where("source_year <> 2023").unionByName(trips.where("source_year = 2019"))
    stale = stale.unionByName(trips.where("source_year = 2013").withColumn("source_year", F.lit(2012)))
    trip_store.write_trips(stale, path)
    once = trip_store.overwrite_trip_years(spark, trips, path, [2012, 2019, 2023])
    assert _same(once, trips)
    twice = trip_store.overwrite_trip_years(spark, trips, path, [2012, 2019, 2023])
    assert _same(twice, trips)
    kept = trip_store.overwrite_trip_years(spark, trips.where("source_year = 2019"), path, [2019])
    assert _same(kept, trips)


def test_stored_table_prunes_partitions(spark, data_root):
    path = tempfile.mkdtemp(prefix="trips-") + "/t"
    trip_store.write_trips(jobs.trips(spark, f"{data_root}/sf0.001"), path)
    plan = trip_store.read_trips(spark, path).where("source_year = 2019").select("trip_id")._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PartitionFilters: [isnotnull(source_year" in text and "ReadSchema: struct<trip_id:string>" in text


def test_export_round_trip(spark, data_root):
    trips = jobs.trips(spark, f"{data_root}/odd")
    path = tempfile.mkdtemp(prefix="export-") + "/csv"
    lines = trip_store.export_trip_csv(trips, path)
    assert lines.count() == trips.count()
    assert sorted(os.listdir(path))[0].startswith("source_year=") or "_SUCCESS" in os.listdir(path)
    back = trip_store.read_trip_csv(spark, path)
    assert _same(back.select(*TRIPS_COLUMNS), trips)


def test_streaming_resumes_without_loss_or_duplication(spark, data_root):
    data = f"{data_root}/sf0.001"
    landing = tempfile.mkdtemp(prefix="landing-")
    legacy_dir, modern_dir = f"{landing}/legacy", f"{landing}/modern"
    legacy = jobs.legacy_lines(spark, data)
    modern = jobs.modern_lines(spark, data)
    # The raw files arrive in two batches; the query stops in between and is restarted.
    legacy.where(F.col("file_name") < "rides_2016").write.parquet(f"{legacy_dir}/part1")
    modern.where(F.col("file_name") < "2022").write.parquet(f"{modern_dir}/part1")
    out_dir = tempfile.mkdtemp(prefix="stream-")
    stations = jobs.station_lines(spark, data)
    first = stream_trip_files(spark, f"{legacy_dir}/*", f"{modern_dir}/*", stations, f"{out_dir}/t", f"{out_dir}/c")
    n_first = first.count()
    legacy.where(F.col("file_name") >= "rides_2016").write.parquet(f"{legacy_dir}/part2")
    modern.where(F.col("file_name") >= "2022").write.parquet(f"{modern_dir}/part2")
    second = stream_trip_files(spark, f"{legacy_dir}/*", f"{modern_dir}/*", stations, f"{out_dir}/t", f"{out_dir}/c")
    third = stream_trip_files(spark, f"{legacy_dir}/*", f"{modern_dir}/*", stations, f"{out_dir}/t", f"{out_dir}/c")
    full = jobs.trips(spark, data)
    assert 0 < n_first < full.count()
    assert _same(second, full) and _same(third, full)


def test_approximate_bike_counts_are_close(spark, data_root):
    data = f"{data_root}/sf0.01"
    exact = {r.year: r.bikes for r in jobs.active_bikes_by_year(spark, data).collect()}
    approx = {r.year: r.bikes for r in jobs.approx_active_bikes_by_year(spark, data).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_streaming_reads_tables_that_are_folders(spark, data_root):
    data = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="tables-")
    for table in ("legacy_ride_lines", "modern_ride_lines", "station_lines"):
        spark.read.parquet(f"{data}/{table}.parquet").repartition(2).write.parquet(f"{folder}/{table}.parquet")
    assert _same(jobs.stream_trip_files(spark, folder), jobs.trips(spark, data))


def test_large_years_are_written_by_several_tasks(spark):
    path = tempfile.mkdtemp(prefix="trips-") + "/t"
    filled = {"trip_id": F.xxhash64("id").cast("string"), "source_year": F.lit(2019)}
    columns = [filled.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRIPS_SCHEMA]
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size, None)
    spark.conf.set(size, "64k")
    try:
        trip_store.write_trips(spark.range(0, 100_000, 1, 8).select(*columns), path)
    finally:
        spark.conf.unset(size) if before is None else spark.conf.set(size, before)
    assert len([f for f in os.listdir(f"{path}/source_year=2019") if f.startswith("part-")]) > 1


def test_times_do_not_depend_on_the_session_zone(spark):
    # 02:30 on that day does not exist on clocks in Chicago.
    row = trip(trip_id="1", started_at=datetime(2019, 3, 10, 1, 50), ended_at=datetime(2019, 3, 10, 2, 30))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = trips_df(spark, [row])
        seconds = df.select(signed_seconds()).first()[0]
        line = df.select(trip_store.trip_csv_line(df).alias("line")).first().line
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seconds == 40 * 60 and "2019-03-10T01:50:00,2019-03-10T02:30:00" in line
