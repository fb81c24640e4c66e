"""Bike-share trip analytics on Apache Spark.

The package turns raw trip and station CSV lines into one canonical, typed
``trips`` table and offers lazy ``DataFrame -> DataFrame`` jobs over it:
rider demographics, fleet mileage and repairs, station popularity and flow,
route networks, fares and revenue, and trend forecasts.

Layout:

* ``sources``   -- readers for raw line tables and the stored trips table.
* ``functions`` -- column expressions (CSV fields, timestamps, durations, geo).
* ``operators`` -- reusable relational building blocks (top-k, spines,
  histograms, connected components).
* ``plans``     -- the analysis jobs, one module per subject.
* ``streaming`` -- incremental ingest with Structured Streaming.
* ``jobs``      -- one ``(spark, data_dir)`` entry point per job.
* ``llm``       -- an independent part: operators for text corpora.
"""

from spokewise.schema import TRIPS_COLUMNS, TRIPS_SCHEMA

__all__ = ["TRIPS_COLUMNS", "TRIPS_SCHEMA"]
