"""geopanel: region-by-day epidemic panels on Spark.

The package turns raw daily feeds (case snapshot files, state snapshot files,
activity and driving indices, hospital forecasts, reproduction-number
estimates, census population and map boundaries) into curated long panels
keyed by ``(fips, date)``, derives changes, running averages and per-capita
rates, and answers report, comparison and map queries as DataFrames.

Layout:

* ``functions`` - column expressions (keys, dates, rounding, names, labels).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (dedupe,
  calendars, windows, totals, reshaping, cross-sections).
* ``sources`` - readers and writers (tables, snapshot folders, packed text,
  archives, boundaries, curated storage).
* ``plans`` - the feed builds, reports and the refresh job, each a function
  of ``(spark, data_dir)``.
* ``streaming`` - incremental ingest of snapshot files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
