"""Canonical trips straight from folders of downloaded log files."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans.ingest import canonical_trips
from spokewise.sources.raw_lines import read_text_files


def trips_from_folders(
    spark: SparkSession,
    legacy: str | None,
    modern: str | None,
    stations: str | None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """All trips in the text files of the given folders.

    ``legacy`` holds trip files of 2013-2019, ``modern`` of 2020-2023 and ``stations`` station snapshots. A trip's year comes
    from the name of its file, not from folders; trips of files without a year stay, with a NULL year. Without ``stations``, legacy
    trips have no coordinates.
    """
    lines = [read_text_files(spark, folder) if folder else None for folder in (legacy, modern, stations)]
    return canonical_trips(*lines, years)
