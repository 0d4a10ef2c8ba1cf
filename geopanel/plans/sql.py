"""Shared SQL fragments for the DuckDB statements that cross-check the jobs.

They restate, independently of the DataFrame code, how a raw table becomes
the typed rows the jobs work on.
"""

# Report date of a snapshot file name MM-DD-YYYY.csv, else NULL.
REPORT_DATE = (
    "CASE WHEN regexp_full_match({f}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}\\.csv') "
    "THEN CAST(try_strptime(substr({f}, 1, 10), '%m-%d-%Y') AS DATE) END"
)


def report_date(col: str = "snapshot_file") -> str:
    return REPORT_DATE.format(f=col)


def integral(col: str = "fips") -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND {col} = round({col}))"


# Round half-even to two decimals on the binary value, as rint(x * 100) / 100.
def round2(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


# The state series: state rows keyed 1..56, one per key and report date, the highest line winning.
STATE_SERIES_CTE = f"""
state_rows AS (
    SELECT CAST(fips AS INTEGER) AS fips, {report_date()} AS date, source_line, province_state,
           confirmed, deaths, recovered,
           coalesce(people_tested, total_test_results) AS tested,
           people_hospitalized AS hospitalized, incident_rate,
           coalesce(mortality_rate, case_fatality_ratio) AS fatality_ratio,
           testing_rate, hospitalization_rate
    FROM state_reports
    WHERE {integral()} AND fips BETWEEN 1 AND 56
),
state_series AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY fips, date ORDER BY source_line DESC) AS rn
        FROM state_rows WHERE date IS NOT NULL
    ) WHERE rn = 1
)"""

# Distinct case lines with report date and integral key.
CASE_LINES_CTE = f"""
case_lines AS (
    SELECT DISTINCT ON (snapshot_file, source_line)
           snapshot_file, source_line, {report_date()} AS date,
           CASE WHEN {integral()} AND fips BETWEEN -2147483648 AND 2147483647 THEN CAST(fips AS INTEGER) END AS fips,
           admin2, province_state, country_region, last_update, lat, long_,
           confirmed, deaths, recovered, active
    FROM case_reports
)"""

CENSUS_CTE = """
regions AS (
    SELECT CASE WHEN county_code = 0 THEN state_code ELSE state_code * 1000 + county_code END AS fips,
           county_code = 0 AS is_state, state_code, county_code, state_name, county_name,
           pop_estimate_2019 AS population, pop_change_2019 AS pop_change
    FROM census_population
)"""
