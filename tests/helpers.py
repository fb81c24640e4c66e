from datetime import datetime, timedelta

from spokewise.schema import TRIPS_COLUMNS, TRIPS_SCHEMA

BASE = datetime(2019, 6, 1, 8, 0, 0)


def trip(**kw):
    """A canonical trips row; unspecified columns are NULL, times default to a 10-minute ride."""
    row = dict.fromkeys(TRIPS_COLUMNS)
    row.update(started_at=BASE, ended_at=BASE + timedelta(minutes=10), source_year=2019)
    row.update(kw)
    return tuple(row[c] for c in TRIPS_COLUMNS)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIPS_SCHEMA)


def lines_df(spark, file_name, lines):
    return spark.createDataFrame([(file_name, ln) for ln in lines], "file_name string, line string")
