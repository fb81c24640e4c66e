"""Physical plan shape: no Python evaluation, broadcast enrichment, pruned scans, bounded windows."""

from spokewise import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_run_without_python_udfs(spark, data_root):
    data = f"{data_root}/sf0.001"
    for name in ["rider_class_by_year", "top_station_revenue", "bike_mileage", "station_net_flow", "duplicate_trip_ids"]:
        text = _plan(getattr(jobs, name)(spark, data))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_enrichment_broadcasts_the_station_dimension(spark, data_root):
    text = _plan(jobs.enrich_coordinates(spark, f"{data_root}/sf0.001"))
    assert text.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in text


def test_modern_only_jobs_do_not_read_legacy_lines(spark, data_root):
    text = _plan(jobs.top_station_revenue(spark, f"{data_root}/sf0.001"))
    assert "modern_ride_lines" in text and "legacy_ride_lines" not in text


def test_preview_limits_each_year_before_the_shuffle(spark, data_root):
    text = _plan(jobs.preview_by_year(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_station_counts_aggregate_before_the_shuffle(spark, data_root):
    text = _plan(jobs.top_start_stations(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in text and "TakeOrderedAndProject" in text


def test_years_are_chosen_before_lines_are_parsed(spark, data_root):
    text = _plan(jobs.top_station_revenue(spark, f"{data_root}/sf0.001"))
    # Plans print from the result down to the scan.
    assert text.index("Generate explode") < text.rindex("regexp_extract(file_name")
    assert "Filter" in text[text.rindex("Generate explode") : text.rindex("FileScan")]


def test_jobs_read_each_table_once(spark, data_root):
    once = ["economics_summary", "duration_by_year_age_bin", "age_bin_by_rider_class", "station_popularity_extremes", "weak_stations", "net_flow_histogram", "forecast_rider_class"]
    for name in once:
        text = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
        for table in ("legacy_ride_lines", "modern_ride_lines"):
            assert text.count(f"{table}.parquet") <= 1, name
