"""Raw lines to canonical trips.

Two generations of trip logs are normalised into one schema
(:data:`spokewise.schema.TRIPS_SCHEMA`):

* legacy lines (2013-2019): 12 CSV fields, four timestamp layouts, bike ids,
  gender and birth year, no coordinates;
* modern lines (2020-2023): 13 CSV fields with bike type and coordinates.

Legacy trips get coordinates from the station snapshots by exact station
name. Every step is a projection, a filter or a broadcast join, so ingest is a
single pipelined stage per input split and scales with the number of files.
Rows are never deduplicated: repeated lines stay, as they do in the raw logs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.csv_lines import csv_fields, field, first_year_in, is_digits, text, to_number
from spokewise.functions.timestamps import layout_kind, parse_time
from spokewise.schema import LEGACY_YEARS, MODERN_YEARS, TRIPS_COLUMNS, TRIPS_SCHEMA

_TYPES = {f.name: f.dataType for f in TRIPS_SCHEMA.fields}

# Declared raw layouts: field name -> zero-based position (negative from the end).
LEGACY_LAYOUT = {
    "trip_id": 0,
    "start": 1,
    "end": 2,
    "bike_id": 3,
    "start_station": -6,
    "end_station": -4,
    "rider_label": -3,
    "gender": -2,
    "birth_year": -1,
}

MODERN_LAYOUT = {
    "trip_id": 0,
    "bike_type": 1,
    "start": 2,
    "end": 3,
    "start_station": 4,
    "end_station": 6,
    "start_lat": 8,
    "start_lng": 9,
    "end_lat": 10,
    "end_lng": 11,
    "rider_label": 12,
}
MODERN_WIDTH = 13

STATION_LAYOUT = {"id": 0, "name": 1, "lat": 2, "lng": 3}


def _null(name: str):
    return F.lit(None).cast(_TYPES[name]).alias(name)


def _split(lines: DataFrame) -> DataFrame:
    """Lines with their raw CSV fields as ``_f``, split once per line.

    The split sits behind a one-element ``explode``: the optimizer cannot push
    predicates on ``_f`` below a generator, so it cannot copy the regular
    expression into the filters that read fields.
    """
    return lines.select("file_name", F.explode(F.array(csv_fields(F.col("line")))).alias("_f"))


def _barrier(df: DataFrame) -> DataFrame:
    """Pass rows through a generator so later filters stay above the parsing projections.

    Each parsing step is its own projection, where whole-stage code
    generation shares repeated subexpressions; a filter pushed below them
    would evaluate the parsing expressions a second time.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _raw_fields(lines: DataFrame, layout: dict) -> DataFrame:
    f = F.col("_f")
    return _split(lines).select(
        "file_name", F.size(f).alias("_width"), *[field(f, pos).alias(f"_raw_{name}") for name, pos in layout.items()]
    )


def _with_times(df: DataFrame, slashed: bool, seconds_required: bool) -> DataFrame:
    staged = df.select(
        "*",
        layout_kind(F.col("_raw_start"), slashed, seconds_required).alias("_sk"),
        layout_kind(F.col("_raw_end"), slashed, seconds_required).alias("_ek"),
    )
    return staged.select(
        "*",
        parse_time(F.col("_raw_start"), F.col("_sk")).alias("started_at"),
        parse_time(F.col("_raw_end"), F.col("_ek")).alias("ended_at"),
    )


def legacy_fields(lines: DataFrame) -> DataFrame:
    """Legacy lines with typed fields and a ``_fields_ok`` flag for the validation rules."""
    raw = _with_times(_raw_fields(lines, LEGACY_LAYOUT), slashed=True, seconds_required=False)
    birth = F.col("_raw_birth_year")
    birth_ok = (F.coalesce(birth, F.lit("")) == "") | is_digits(birth)
    typed = raw.select(
        "file_name",
        F.col("_raw_trip_id").alias("trip_id"),
        "started_at",
        "ended_at",
        text(F.col("_raw_start_station")).alias("start_station"),
        text(F.col("_raw_end_station")).alias("end_station"),
        text(F.col("_raw_rider_label")).alias("rider_label"),
        text(F.col("_raw_gender")).alias("gender"),
        text(birth).try_cast("int").alias("_birth_year"),
        text(F.col("_raw_bike_id")).alias("bike_id"),
        first_year_in(F.col("file_name"), *LEGACY_YEARS).alias("source_year"),
        (is_digits(F.col("_raw_trip_id")) & birth_ok).alias("_fields_ok"),
    )
    return _barrier(typed)


def ingest_legacy_trips(lines: DataFrame) -> DataFrame:
    """Parse 2013-2019 trip lines into canonical trips.

    A line is kept when its first field is all digits, both times parse on
    their own in one of the four accepted layouts, and the birth year is empty
    or all digits. Headers, junk, impossible dates and decimal birth years are
    dropped. ``age`` is the start year minus the birth year; ``source_year`` is
    the first year 2013-2019 in the file name. Coordinates stay NULL until
    :func:`enrich_coordinates`.
    """
    typed = legacy_fields(lines)
    kept = typed.where(F.col("_fields_ok") & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    return kept.select(
        "trip_id",
        _null("bike_type"),
        "started_at",
        "ended_at",
        "start_station",
        "end_station",
        _null("start_lat"),
        _null("start_lng"),
        _null("end_lat"),
        _null("end_lng"),
        "rider_label",
        "gender",
        (F.year("started_at") - F.col("_birth_year")).cast("int").alias("age"),
        "bike_id",
        "source_year",
    )


def modern_fields(lines: DataFrame) -> DataFrame:
    """Modern lines with typed fields and a ``_fields_ok`` flag for the validation rules."""
    raw = _with_times(_raw_fields(lines, MODERN_LAYOUT), slashed=False, seconds_required=True)
    typed = raw.select(
        "file_name",
        text(F.col("_raw_trip_id")).alias("trip_id"),
        text(F.col("_raw_bike_type")).alias("bike_type"),
        "started_at",
        "ended_at",
        text(F.col("_raw_start_station")).alias("start_station"),
        text(F.col("_raw_end_station")).alias("end_station"),
        to_number(F.col("_raw_start_lat")).alias("start_lat"),
        to_number(F.col("_raw_start_lng")).alias("start_lng"),
        to_number(F.col("_raw_end_lat")).alias("end_lat"),
        to_number(F.col("_raw_end_lng")).alias("end_lng"),
        text(F.col("_raw_rider_label")).alias("rider_label"),
        first_year_in(F.col("file_name"), *MODERN_YEARS).alias("source_year"),
        (
            (F.col("_width") >= MODERN_WIDTH) & ~F.coalesce(F.col("_raw_trip_id") == "ride_id", F.lit(False))
        ).alias("_fields_ok"),
    )
    return _barrier(typed)


def ingest_modern_trips(lines: DataFrame) -> DataFrame:
    """Parse 2020-2023 ride lines into canonical trips.

    A line is kept when it has at least 13 fields, its first field is not the
    ``ride_id`` header and both times are valid ``yyyy-M-d H:m:s`` date-times.
    Extra fields are ignored; empty stations, negative and multi-day durations
    are kept. Coordinates that are empty or not numbers become NULL.
    """
    typed = modern_fields(lines)
    kept = typed.where(F.col("_fields_ok") & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    return kept.select(
        "trip_id",
        "bike_type",
        "started_at",
        "ended_at",
        "start_station",
        "end_station",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        "rider_label",
        _null("gender"),
        _null("age"),
        _null("bike_id"),
        "source_year",
    )


def station_dimension(lines: DataFrame) -> DataFrame:
    """One station record per numeric id from all station snapshot lines.

    A line is valid when its id is all digits (quoted ids are accepted), its
    name is non-empty and both coordinates are numbers; ids beyond 64 bits are
    dropped. Among the valid lines
    of an id the least ``(file_name, name, lat, lng)`` wins, which makes the
    choice independent of file order. Two ids may share a name.
    """
    raw = _raw_fields(lines, STATION_LAYOUT)
    parsed = _barrier(
        raw.select(
            F.col("_raw_id").alias("id"),
            F.struct(
                F.col("file_name"),
                F.col("_raw_name").alias("name"),
                to_number(F.col("_raw_lat")).alias("lat"),
                to_number(F.col("_raw_lng")).alias("lng"),
            ).alias("rec"),
        )
    )
    valid = parsed.where(
        is_digits(F.col("id"))
        & (F.coalesce(F.col("rec.name"), F.lit("")) != "")
        & F.col("rec.lat").isNotNull()
        & F.col("rec.lng").isNotNull()
    )
    numbered = valid.select(F.col("id").try_cast("bigint").alias("station_id"), "rec").where("station_id is not null")
    return numbered.groupBy("station_id").agg(F.min("rec").alias("rec")).select(
        "station_id", F.col("rec.name").alias("name"), F.col("rec.lat").alias("lat"), F.col("rec.lng").alias("lng")
    )


def enrich_coordinates(trips: DataFrame, stations: DataFrame, unique_names: bool = False) -> DataFrame:
    """Attach start and end coordinates by exact station name.

    A name held by ``k`` station ids yields ``k`` matches, so a trip whose
    start name has ``k`` ids and end name ``m`` ids becomes ``k * m`` rows; a
    side without a match keeps one row with NULL coordinates. ``unique_names``
    keeps only the least station id of each name, so that no trip multiplies.
    A small dimension is broadcast by Spark's own size limit; trips then do not
    shuffle.
    """
    if unique_names:
        record = F.struct("station_id", "lat", "lng")
        stations = stations.groupBy("name").agg(F.min(record).alias("s")).select("name", "s.lat", "s.lng")
    dim = stations.select("name", "lat", "lng")
    start = dim.select(F.col("name").alias("_sn"), F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    end = dim.select(F.col("name").alias("_en"), F.col("lat").alias("_elat"), F.col("lng").alias("_elng"))
    joined = trips.join(start, trips["start_station"] == start["_sn"], "left").join(
        end, F.col("end_station") == end["_en"], "left"
    )
    replaced = {
        "start_lat": F.col("_slat"),
        "start_lng": F.col("_slng"),
        "end_lat": F.col("_elat"),
        "end_lng": F.col("_elng"),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in TRIPS_COLUMNS])


def _overlaps(years: tuple[int, int] | None, era: tuple[int, int]) -> bool:
    return years is None or (years[0] <= era[1] and years[1] >= era[0])


def canonical_trips(
    legacy_lines: DataFrame | None,
    modern_lines: DataFrame | None,
    station_lines: DataFrame | None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Canonical trips from raw lines, as one lazy plan.

    ``years`` (inclusive) selects source years; an era whose years lie outside
    the range is not read at all, and of the other only lines of files with a
    year in the range are parsed. Without ``years`` all lines count, those of
    files without a year too. Legacy trips are enriched with coordinates.
    """
    parts = []

    def chosen(lines: DataFrame, era: tuple[int, int]) -> DataFrame:
        return lines if years is None else lines.where(first_year_in(F.col("file_name"), *era).between(*years))

    if legacy_lines is not None and _overlaps(years, LEGACY_YEARS):
        legacy = ingest_legacy_trips(chosen(legacy_lines, LEGACY_YEARS))
        if station_lines is not None:
            legacy = enrich_coordinates(legacy, station_dimension(station_lines))
        parts.append(legacy)
    if modern_lines is not None and _overlaps(years, MODERN_YEARS):
        parts.append(ingest_modern_trips(chosen(modern_lines, MODERN_YEARS)))
    if not parts:
        raise ValueError(f"no raw trip lines cover years {years}")
    trips = parts[0]
    for p in parts[1:]:
        trips = trips.unionByName(p)
    return trips


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw line tables registered as views under
# their table names. Tests compare the Spark jobs with these statements; they
# spell out the same rules in a second engine.

def _sql_field(position: int) -> str:
    index = position + 1 if position >= 0 else position
    raw = f"f[{index}]"
    return (
        f"(CASE WHEN regexp_full_match({raw}, '\"(?:[^\"]|\"\")*\"') "
        f"THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END)"
    )


def _sql_ts(expr: str, slashed: bool, seconds_required: bool) -> str:
    d = "[0-9]{1,2}"
    sec = f":{d}" if seconds_required else f"(?::{d})?"
    dashed = f"[0-9]{{4}}-{d}-{d} {d}:{d}{sec}"
    layouts = [f"regexp_full_match({expr}, '{dashed}')"]
    formats = ["'%Y-%m-%d %H:%M:%S'"] if seconds_required else ["'%Y-%m-%d %H:%M:%S'", "'%Y-%m-%d %H:%M'"]
    if slashed:
        layouts.append(f"regexp_full_match({expr}, '{d}/{d}/[0-9]{{4}} {d}:{d}{sec}')")
        formats += ["'%m/%d/%Y %H:%M:%S'", "'%m/%d/%Y %H:%M'"]
    return (
        f"CASE WHEN {' OR '.join(layouts)} "
        f"THEN CAST(try_strptime({expr}, [{', '.join(formats)}]) AS TIMESTAMP) END"
    )


_SPLIT_SQL = "regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"

# Every legacy line with its parsed fields and the flags of the validation rules.
LEGACY_PARSED_SQL = f"""
SELECT file_name, trip_id, started_at, ended_at, start_station, end_station, rider_label, gender, birth, bike_id,
       source_year,
       regexp_full_match(coalesce(trip_id, ''), '[0-9]+')
         AND (birth IS NULL OR regexp_full_match(birth, '[0-9]+'))
         AND started_at IS NOT NULL AND ended_at IS NOT NULL AS kept
FROM (
  SELECT file_name,
         {_sql_field(0)} AS trip_id,
         {_sql_ts(_sql_field(1), True, False)} AS started_at,
         {_sql_ts(_sql_field(2), True, False)} AS ended_at,
         nullif({_sql_field(-6)}, '') AS start_station,
         nullif({_sql_field(-4)}, '') AS end_station,
         nullif({_sql_field(-3)}, '') AS rider_label,
         nullif({_sql_field(-2)}, '') AS gender,
         nullif({_sql_field(-1)}, '') AS birth,
         nullif({_sql_field(3)}, '') AS bike_id,
         CAST(nullif(regexp_extract(file_name, '(2013|2014|2015|2016|2017|2018|2019)', 1), '') AS INTEGER)
           AS source_year
  FROM (SELECT file_name, {_SPLIT_SQL} AS f FROM legacy_ride_lines)
)
"""

LEGACY_TRIPS_SQL = f"""
SELECT trip_id, CAST(NULL AS VARCHAR) AS bike_type, started_at, ended_at, start_station, end_station,
       CAST(NULL AS DOUBLE) AS start_lat, CAST(NULL AS DOUBLE) AS start_lng,
       CAST(NULL AS DOUBLE) AS end_lat, CAST(NULL AS DOUBLE) AS end_lng,
       rider_label, gender, CAST(year(started_at) - CAST(birth AS BIGINT) AS INTEGER) AS age,
       bike_id, source_year
FROM ({LEGACY_PARSED_SQL})
WHERE kept
"""

_NUM_SQL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _sql_num(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_NUM_SQL}') THEN CAST({expr} AS DOUBLE) END"


# Every modern line with its parsed fields and the flags of the validation rules.
MODERN_PARSED_SQL = f"""
SELECT *, width >= 13 AND trip_id IS DISTINCT FROM 'ride_id'
          AND started_at IS NOT NULL AND ended_at IS NOT NULL AS kept
FROM (
  SELECT file_name,
         nullif({_sql_field(0)}, '') AS trip_id,
         nullif({_sql_field(1)}, '') AS bike_type,
         {_sql_ts(_sql_field(2), False, True)} AS started_at,
         {_sql_ts(_sql_field(3), False, True)} AS ended_at,
         nullif({_sql_field(4)}, '') AS start_station,
         nullif({_sql_field(6)}, '') AS end_station,
         {_sql_num(_sql_field(8))} AS start_lat,
         {_sql_num(_sql_field(9))} AS start_lng,
         {_sql_num(_sql_field(10))} AS end_lat,
         {_sql_num(_sql_field(11))} AS end_lng,
         nullif({_sql_field(12)}, '') AS rider_label,
         CAST(nullif(regexp_extract(file_name, '(2020|2021|2022|2023)', 1), '') AS INTEGER) AS source_year,
         len(f) AS width
  FROM (SELECT file_name, {_SPLIT_SQL} AS f FROM modern_ride_lines)
)
"""

MODERN_TRIPS_SQL = f"""
SELECT trip_id, bike_type, started_at, ended_at, start_station, end_station,
       start_lat, start_lng, end_lat, end_lng, rider_label,
       CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS INTEGER) AS age, CAST(NULL AS VARCHAR) AS bike_id,
       source_year
FROM ({MODERN_PARSED_SQL})
WHERE kept
"""

STATION_DIMENSION_SQL = f"""
SELECT CAST(id AS BIGINT) AS station_id,
       arg_min(name, struct_pack(file_name := file_name, name := name, lat := lat, lng := lng)) AS name,
       arg_min(lat, struct_pack(file_name := file_name, name := name, lat := lat, lng := lng)) AS lat,
       arg_min(lng, struct_pack(file_name := file_name, name := name, lat := lat, lng := lng)) AS lng
FROM (
  SELECT file_name, {_sql_field(0)} AS id, {_sql_field(1)} AS name,
         {_sql_num(_sql_field(2))} AS lat, {_sql_num(_sql_field(3))} AS lng
  FROM (SELECT file_name, {_SPLIT_SQL} AS f FROM station_lines)
)
WHERE regexp_full_match(id, '[0-9]+') AND coalesce(name, '') <> '' AND lat IS NOT NULL AND lng IS NOT NULL
GROUP BY CAST(id AS BIGINT)
"""

ENRICHED_LEGACY_SQL = f"""
SELECT t.trip_id, t.bike_type, t.started_at, t.ended_at, t.start_station, t.end_station,
       s.lat AS start_lat, s.lng AS start_lng, e.lat AS end_lat, e.lng AS end_lng,
       t.rider_label, t.gender, t.age, t.bike_id, t.source_year
FROM ({LEGACY_TRIPS_SQL}) t
LEFT JOIN ({STATION_DIMENSION_SQL}) s ON t.start_station = s.name
LEFT JOIN ({STATION_DIMENSION_SQL}) e ON t.end_station = e.name
"""

# The canonical trips of all years, as the jobs see them.
TRIPS_SQL = f"({ENRICHED_LEGACY_SQL}) UNION ALL ({MODERN_TRIPS_SQL})"


def with_trips_sql(body: str) -> str:
    """Prefix a reference query with a ``trips`` CTE over the raw line views."""
    return f"WITH trips AS ({TRIPS_SQL})\n{body}"


# Trips of the canonical table, as stored and read back, or streamed in.
UNIFIED_TRIPS_SQL = f"SELECT * FROM ({TRIPS_SQL})"
