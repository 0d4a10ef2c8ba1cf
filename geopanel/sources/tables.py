"""Raw feed tables stored as Parquet, one file or folder per feed under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CENSUS = "census_population"
CASES = "case_reports"
STATES = "state_reports"
ACTIVITY = "mobility_reports"
DRIVING = "driving_index"
FORECAST = "hospital_forecast"
SUMMARY = "hospital_summary"
RT = "rt_estimates"
BOUNDARIES = "boundary_features"

FEEDS = (CENSUS, CASES, STATES, ACTIVITY, DRIVING, FORECAST, SUMMARY, RT, BOUNDARIES)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw feed.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
