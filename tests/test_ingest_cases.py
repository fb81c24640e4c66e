"""Raw-line parsing on small made-up files with every awkward case the logs contain."""

from datetime import datetime

from helpers import lines_df
from pyspark.sql import functions as F
from spokewise.functions.csv_lines import FIELD_PATTERN, csv_fields
from spokewise.functions.timestamps import layout_kind, parse_time
from spokewise.plans import ingest


def test_legacy_layouts_and_rejects(spark):
    # Made-up legacy lines: one per timestamp layout, plus a header, an impossible
    # date, a decimal birth year, junk and a quoted line with a comma in a name.
    lines = [
        "trip_id,start,end,bike_id,trip_seconds,from_id,from_name,to_id,to_name,user_type,gender,birth_year",
        "1,2013-06-27 12:11,2013-06-27 12:21,10,600,5,Alder,6,Birch,Subscriber,Male,1983",
        '2,2018-01-01 9:12:00,2018-01-01 9:32:00,11,"1,200.0",6,Birch,6,Birch,Customer,,',
        "3,6/30/2014 9:07,6/30/2014 9:37,10,1800,5,Alder,7,Nowhere,Subscriber,Female,1899",
        '"4","3/31/2017 23:59:07","4/1/2017 00:09:07","12","600","8","Cedar, East","5","Alder","Customer","Male","1997"',
        "5,2/30/2015 1:00,2/30/2015 1:10,10,600,5,Alder,6,Birch,Customer,,",
        "6,2019-05-01 10:00:00,2019-05-01 10:05:00,10,300,5,Alder,6,Birch,Subscriber,Male,1985.0",
        "",
        ",,,,,,,,,,,",
        "x9#3,,garbage line",
    ]
    out = ingest.ingest_legacy_trips(lines_df(spark, "rides_2019_q1_s00.csv", lines)).orderBy("trip_id").collect()
    assert [r.trip_id for r in out] == ["1", "2", "3", "4"]
    assert [r.age for r in out] == [30, None, 115, 20]
    assert out[1].started_at == datetime(2018, 1, 1, 9, 12, 0)
    assert out[2].started_at == datetime(2014, 6, 30, 9, 7)
    assert out[3].start_station == "Cedar, East" and out[3].ended_at == datetime(2017, 4, 1, 0, 9, 7)
    assert out[1].gender is None and out[1].rider_label == "Customer"
    assert {r.source_year for r in out} == {2019}


def test_fields_end_where_the_line_ends(spark):
    # Made-up lines with a stray carriage return or line break after the last field.
    ends = {"1": "1985", "2": "1985\r", "3": "1985\n", "4": '"1985"\r', "5": "\r"}
    lines = [f"{i},2018-01-01 9:12:00,2018-01-01 9:32:00,11,600,6,Birch,6,Birch,Customer,Male,{end}" for i, end in ends.items()]
    lines += ["6\r,2018-01-01 9:12:00,2018-01-01 9:32:00,11,600,6,Birch,6,Birch,Customer,Male,", "7,2018-01-01 9:12:00\r,2018-01-01 9:32:00,11,600,6,Birch,6,Birch,Customer,Male,"]
    out = ingest.ingest_legacy_trips(lines_df(spark, "rides_2018_q1_s00.csv", lines)).collect()
    assert [r.trip_id for r in out] == ["1"]


def test_year_comes_from_file_name_not_start_time(spark):
    lines = ["7,2018-12-31 23:50:00,2019-01-01 00:10:00,3,1200,5,Alder,6,Birch,Subscriber,Male,1990"]
    (row,) = ingest.ingest_legacy_trips(lines_df(spark, "rides_2016_2017_winter_s00.csv", lines)).collect()
    assert row.source_year == 2016 and row.age == 28


def test_modern_rules(spark):
    # Made-up modern lines: a good one, one without stations, one without seconds,
    # one cut short, one with two extra fields and a header.
    lines = [
        "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
        "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual",
        "R1,classic_bike,2023-01-05 08:00:00,2023-01-05 08:10:00,Alder,1,Birch,2,41.88,-87.62,41.89,-87.63,casual",
        "R2,electric_bike,2023-01-05 09:00:00,2023-01-05 08:59:00,,,,,41.9,-87.6,,,member",
        "R3,docked_bike,2023-01-05 09:00,2023-01-05 09:10,Alder,1,Alder,1,41.88,-87.62,41.88,-87.62,casual",
        "R4,classic_bike,2023-01-05 08:00:00,2023-01-05 08:10:00,Alder",
        'R5,classic_bike,2023-02-05 08:00:00,2023-02-05 08:10:00,"Dock, West",3,Birch,2,41.8,-87.6,41.89,x,member,,',
    ]
    out = {r.trip_id: r for r in ingest.ingest_modern_trips(lines_df(spark, "2023-01_rides_s00.csv", lines)).collect()}
    assert sorted(out) == ["R1", "R2", "R5"]
    assert out["R2"].start_station is None and out["R2"].end_lat is None
    assert out["R5"].start_station == "Dock, West" and out["R5"].end_lng is None and out["R5"].end_lat == 41.89
    assert out["R1"].source_year == 2023 and out["R1"].age is None


def test_station_dimension_and_enrichment(spark):
    stations = lines_df(
        spark,
        "stations_2013.csv",
        [
            "id,name,lat,lng,extra",
            "1,Alder,41.88,-87.62,x",
            "1,Alder Renamed,41.881,-87.621,x",
            "2,Birch,41.89,-87.63,x",
            '"3","Cedar","41.90","-87.64","x"',
            "4,Cedar,41.91,-87.65,x",
            "5,Dogwood,,-87.66,x",
            "TEMP-1,Pop-up,41.88,-87.63,10",
        ],
    )
    dim = {r.station_id: r for r in ingest.station_dimension(stations).collect()}
    assert sorted(dim) == [1, 2, 3, 4] and dim[1].name == "Alder"
    legacy = lines_df(
        spark,
        "rides_2015_q1_s00.csv",
        [
            "1,2015-01-01 10:00,2015-01-01 10:10,1,600,1,Alder,2,Birch,Subscriber,Male,1980",
            "2,2015-01-01 10:00,2015-01-01 10:10,1,600,3,Cedar,9,Nowhere,Subscriber,Male,1980",
        ],
    )
    rows = ingest.enrich_coordinates(ingest.ingest_legacy_trips(legacy), ingest.station_dimension(stations)).collect()
    assert len(rows) == 3
    cedar = sorted(r.start_lat for r in rows if r.trip_id == "2")
    assert cedar == [41.90, 41.91]
    assert all(r.end_lat is None for r in rows if r.trip_id == "2")


def test_long_quoted_fields_and_unclosed_quotes(spark):
    # Made-up lines: a very long quoted name, and an opening quote that never closes.
    name = 'Dock "" ' * 7000
    lines = [
        f'1,2018-01-01 9:12:00,2018-01-01 9:32:00,11,1200,6,"{name}",6,Birch,Customer,,',
        '"' + "x" * 60_000 + ",2018-01-01 9:12:00",
    ]
    (row,) = ingest.ingest_legacy_trips(lines_df(spark, "rides_2018_q1_s00.csv", lines)).collect()
    assert row.start_station == name.replace('""', '"')


def test_files_without_a_year_and_empty_ids_stay(spark):
    legacy = lines_df(spark, "rides_s00.csv", ["1,2018-01-01 9:12:00,2018-01-01 9:32:00,11,1200,6,Alder,6,Birch,Customer,,"])
    modern = lines_df(spark, "rides.csv", [",classic_bike,2023-01-05 08:00:00,2023-01-05 08:10:00,Alder,1,Birch,2,41.88,-87.62,41.89,-87.63,casual"])
    rows = ingest.canonical_trips(legacy, modern, None).collect()
    assert sorted((r.trip_id or "", r.source_year) for r in rows) == [("", None), ("1", None)]
    assert all(r.trip_id != "" for r in rows)


def test_over_long_station_ids_are_dropped(spark):
    lines = ["id,name,lat,lng", "12345678901234567890,Alder,41.88,-87.62", "7,Birch,41.89,-87.63"]
    assert [r.station_id for r in ingest.station_dimension(lines_df(spark, "stations_2013.csv", lines)).collect()] == [7]


def test_unique_names_keep_one_row_per_trip(spark):
    stations = lines_df(spark, "stations_2013.csv", ["3,Cedar,41.90,-87.64", "4,Cedar,41.91,-87.65"])
    trips = ingest.ingest_legacy_trips(lines_df(spark, "rides_2015.csv", ["2,2015-01-01 10:00,2015-01-01 10:10,1,600,3,Cedar,3,Cedar,Subscriber,Male,1980"]))
    dim = ingest.station_dimension(stations)
    assert ingest.enrich_coordinates(trips, dim).count() == 4
    assert [r.start_lat for r in ingest.enrich_coordinates(trips, dim, unique_names=True).collect()] == [41.90]


def test_lines_without_quotes_split_like_others(spark):
    lines = ["", ",", "a,,b,", "a\rb,c\n,", " x , y", 'a"b,c', '"a,b",c', "é,\\,|"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    pattern = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(FIELD_PATTERN), 1)
    assert all(r[0] == r[1] for r in df.select(csv_fields(F.col("line")), pattern).collect())


def test_times_of_both_layouts(spark):
    texts = {
        "2020-1-2 3:4:5": datetime(2020, 1, 2, 3, 4, 5), "2020-01-02 03:04": datetime(2020, 1, 2, 3, 4), "1/2/2020 3:4": datetime(2020, 1, 2, 3, 4),
        "12/31/2020 23:59:59": datetime(2020, 12, 31, 23, 59, 59), "2020-2-30 1:1:1": None, "13/2/2020 3:4": None, "2020-1-2 24:00": None,
        "1/2/2020 3:60": None, "2020-1-2 3:4:60": None, "2020-1-2 3:4:5 ": None, "2020-1-2": None,
    }
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    assert dict(df.select("t", parse_time(F.col("t"), layout_kind(F.col("t")))).collect()) == texts
