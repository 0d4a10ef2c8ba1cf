"""The metric catalog, and comparisons that read the stored metric table."""

from __future__ import annotations

import os
import re

import pytest

from geopanel.functions import metric_catalog as catalog
from geopanel.operators import regions as R
from geopanel.plans import hospital, metrics
from geopanel.sources import tables as TB

from .compare import assert_frames_match
from .conftest import data_root, duck_connection


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A small data folder, and its metric table, stored once."""
    folder = os.path.join(data_root(), "sf0.001")
    return folder, metrics.build_metric_table(spark, folder, str(tmp_path_factory.mktemp("metrics")))


def test_labels_tell_all_metrics_apart():
    assert len({m.label for m in catalog.CATALOG}) == len({(m.source, m.metric) for m in catalog.CATALOG}) == len(catalog.CATALOG) == 47
    assert all(m.label and m.unit for m in catalog.CATALOG)
    shown = {m.metric: m.decimals for m in catalog.CATALOG}
    assert [shown[m] for m in ("confirmed_rate", "testing_rate", "mortality_rate", "parks", "deaths_smoothed")] == [2, 0, 1, 1, 0]


def test_catalog_covers_every_stored_metric(spark, stored):
    folder, table = stored
    found = {(r["source"], r["metric"]): r for r in metrics.build_metric_catalog(spark, folder, metrics=table).collect()}
    assert set(found) == {(m.source, m.metric) for m in catalog.CATALOG}
    rows = table.where("value IS NOT NULL").toPandas()
    for (source, metric), row in found.items():
        if source == "forecast":
            continue
        own = rows[rows["metric"] == metric]
        assert (row["states"], row["counties"]) == tuple(own[own["level"] == level]["fips"].nunique() for level in ("state", "county"))
        assert not (row["state_only"] and row["counties"])
        assert (row["first_date"], row["last_date"]) == (own["date"].min(), own["date"].max())
    bands = hospital.build_forecast_bands(spark, folder).where("mean IS NOT NULL AND metric = 'deaths'").toPandas()
    assert found["forecast", "deaths"]["states"] == bands["fips"].nunique()
    assert found["forecast", "deaths"]["last_date"] == bands["date"].max()


def test_a_stored_metric_without_an_entry_is_an_error(spark):
    coverage = spark.createDataFrame(
        [(None, "new_metric", 1, 0, None, None)], "source string, metric string, states long, counties long, first_date date, last_date date"
    )
    with pytest.raises(Exception, match="no catalog entry for metric new_metric"):
        metrics.cataloged(coverage).collect()


def test_counties_beside_their_state_match_sql(spark, stored):
    folder, table = stored
    con = duck_connection(folder)
    con.register("metrics", table.toPandas())
    assert_frames_match(metrics.compare_with_state(spark, folder, metrics=table), con.execute(metrics.COMPARE_WITH_STATE_SQL).fetchdf())


def test_equal_values_share_a_rank(spark):
    rows = [(1, "state", 9.0), (1001, "county", 2.0), (1003, "county", 2.0000000001), (1005, "county", None), (1007, "county", 1.0), (1009, "county", 3.0)]
    table = spark.createDataFrame([(*r, r[2]) for r in rows], "fips int, level string, value double, smooth double")
    table = table.selectExpr("*", "'retail' AS metric", "DATE '2020-05-01' AS date").unionByName(
        table.selectExpr("*", "'tested' AS metric", "DATE '2020-05-01' AS date")
    )
    census = [(1, 0, "A", "A")] + [(1, f - 1000, "A", f"C{f}") for f, level, _ in rows if level == "county"]
    regions = R.build_regions(spark.createDataFrame([(*c, 10, 1) for c in census], "state_code int, county_code int, state_name string, county_name string, pop_estimate_2019 long, pop_change_2019 long"))
    found = {r["fips"]: r for r in metrics.counties_beside_state(table, regions).collect()}
    assert {f: r["rank"] for f, r in found.items()} == {1009: 1, 1001: 2, 1003: 2, 1007: 4, 1005: None}
    assert {(r["metric"], r["state_value"], r["counties"]) for r in found.values()} == {("retail", 9.0, 4)}


def test_comparison_reads_only_the_folders_of_requested_metrics(spark, stored):
    folder, table = stored
    regions = R.build_regions(TB.read_table(spark, folder, TB.CENSUS))
    keys = [r["fips"] for r in regions.orderBy("fips").select("fips").collect()]
    requests = spark.createDataFrame([(f, m) for f in (keys[0], keys[0], keys[-1]) for m in ("deaths", "parks")], "fips int, metric string")
    found = metrics.compare_metrics_from(table, regions, requests)
    expected = table.where(table["metric"].isin("deaths", "parks") & table["fips"].isin(keys[0], keys[-1]))
    assert_frames_match(found.select(expected.drop("level").columns), expected.drop("level").toPandas())
    assert {(r["metric_label"], r["unit"]) for r in found.select("metric_label", "unit").distinct().collect()} == {
        ("Deaths", "deaths"), ("Visits to parks", "percent change from baseline")
    }
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*dynamicpruning", plan), plan
