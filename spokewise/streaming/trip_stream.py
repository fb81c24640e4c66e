"""Incremental ingest: new trip-line files become canonical trips as they land.

Both raw trip line sources are read as file streams; each new file is parsed
with the same rules as batch ingest, legacy trips are enriched against the
static station dimension (a stream-static broadcast join), and the rows are
appended to the year-partitioned trips table. The file sink and the
checkpoint folder record which input files and which output files belong to
each committed micro-batch, so a stopped query resumes where it left off and
every input line lands exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokewise.plans.ingest import enrich_coordinates, ingest_legacy_trips, ingest_modern_trips, station_dimension
from spokewise.schema import LINES_SCHEMA, TRIPS_COLUMNS
from spokewise.sources.trip_store import read_trips


Source = str | tuple[str, str]


def trip_line_stream(
    spark: SparkSession, legacy_source: Source | None, modern_source: Source | None, station_lines: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of canonical trips from line files arriving in the given folders.

    A source is a folder of Parquet line files, or ``(folder, glob)`` to take
    only the files whose names match ``glob``.
    """

    def read(source: Source) -> DataFrame:
        folder, glob = (source, None) if isinstance(source, str) else source
        reader = spark.readStream.schema(LINES_SCHEMA)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    parts = []
    if legacy_source:
        parts.append(enrich_coordinates(ingest_legacy_trips(read(legacy_source)), station_dimension(station_lines)))
    if modern_source:
        parts.append(ingest_modern_trips(read(modern_source)))
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)
    return stream.select(*TRIPS_COLUMNS)


def start_trip_stream(
    spark: SparkSession,
    legacy_source: Source | None,
    modern_source: Source | None,
    station_lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending arriving trips to ``table_path``; progress is kept in ``checkpoint_path``.

    With ``available_now`` the query consumes what has arrived and stops;
    otherwise it keeps running and picks up new files as they appear.
    """
    stream = trip_line_stream(spark, legacy_source, modern_source, station_lines, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("source_year")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_trip_files(
    spark: SparkSession,
    legacy_source: Source | None,
    modern_source: Source | None,
    station_lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all trip lines that have arrived, append them to the table and return it as read back.

    Calling it again with the same paths resumes from the saved progress:
    files already committed are not read again.
    """
    query = start_trip_stream(
        spark, legacy_source, modern_source, station_lines, table_path, checkpoint_path, True, max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_trips(spark, table_path)
