"""Raw line tables: one row per text line of a trip or station file.

Raw logs arrive either as text files or already landed as a two-column table
``(file_name string, line string)``. Both readers return that shape so the
ingest jobs do not care where lines come from. Lines are never split by a
schema-inferring CSV reader: the jobs parse fields with declared layouts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.schema import LINES_SCHEMA

LEGACY_LINES = "legacy_ride_lines"
MODERN_LINES = "modern_ride_lines"
STATION_LINES = "station_lines"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed line table stored as Parquet with columns ``file_name`` and ``line``."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw text files as ``(file_name, line)``; ``file_name`` is the base name of each file."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths)).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_named_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A line table of a data folder that holds ``<table>.parquet`` files."""
    return read_line_table(spark, table_path(data_dir, table))
