"""The catalog of metrics: what each one is called, counted in and taken from, and who reports it.

The jobs that build the metric table and the forecast bands take the names of
their metrics from here, so a metric without an entry can't be built.
"""

from __future__ import annotations

from typing import NamedTuple


class Metric(NamedTuple):
    """``source`` is cases, activity, driving or forecast; ``decimals`` are those to show."""

    source: str
    metric: str
    label: str
    unit: str
    decimals: int = 0
    state_only: bool = False


CATALOG_SCHEMA = "source string, metric string, label string, unit string, decimals int, state_only boolean"
PER_PEOPLE = "per 100,000 people"


def _counted(name: str, total: str, new: str, unit: str) -> list[Metric]:
    """A running total with its changes, each also in relation to the population."""
    forms = [
        (name, total, unit),
        (f"d_{name}", f"{new} per day", f"{unit} per day"),
        (f"{name}_wk", f"{new} per week", f"{unit} per week"),
        (f"d2_{name}", f"Daily change in {new.lower()} per day", f"{unit} per day, per day"),
        (f"d2_{name}_wk", f"Weekly change in {new.lower()} per week", f"{unit} per week, per week"),
    ]
    counts = [Metric("cases", *form) for form in forms]
    return counts + [Metric("cases", f"{m.metric}_rate", f"{m.label} {PER_PEOPLE}", f"{m.unit} {PER_PEOPLE}", 2) for m in counts]


CATALOG = (
    *_counted("confirmed", "Confirmed cases", "New cases", "cases"),
    *_counted("deaths", "Deaths", "New deaths", "deaths"),
    Metric("cases", "recovered", "Recovered people", "people", 0, True),
    Metric("cases", "active", "Active cases", "cases", 0, True),
    Metric("cases", "tested", "People tested", "people", 0, True),
    Metric("cases", "d_tested", "People tested per day", "people per day", 0, True),
    Metric("cases", "tested_wk", "People tested per week", "people per week", 0, True),
    Metric("cases", "testing_rate", f"People tested {PER_PEOPLE}", f"people {PER_PEOPLE}", 0, True),
    Metric("cases", "people_hospitalized", "People taken to hospital", "people", 0, True),
    Metric("cases", "hospitalization_rate", "Share of cases taken to hospital", "percent of cases", 2, True),
    Metric("cases", "mortality_rate", "Share of cases that died", "percent of cases", 1, True),
    Metric("activity", "retail", "Visits to shops and leisure places", "percent change from baseline", 1),
    Metric("activity", "grocery", "Visits to food shops and pharmacies", "percent change from baseline", 1),
    Metric("activity", "parks", "Visits to parks", "percent change from baseline", 1),
    Metric("activity", "transit", "Visits to stations", "percent change from baseline", 1),
    Metric("activity", "workplaces", "Visits to workplaces", "percent change from baseline", 1),
    Metric("activity", "residential", "Time spent at home", "percent change from baseline", 1),
    Metric("driving", "driving_pct", "Requests for driving directions", "percent change from baseline", 1),
    Metric("forecast", "allbed", "Forecast of hospital beds needed", "beds", 0, True),
    Metric("forecast", "ICUbed", "Forecast of intensive-care beds needed", "beds", 0, True),
    Metric("forecast", "InvVen", "Forecast of ventilators needed", "ventilators", 0, True),
    Metric("forecast", "admis", "Forecast of hospital admissions", "people per day", 0, True),
    Metric("forecast", "newICU", "Forecast of intensive-care admissions", "people per day", 0, True),
    Metric("forecast", "deaths", "Forecast of deaths per day", "deaths per day", 0, True),
    Metric("forecast", "deaths_smoothed", "Forecast of deaths per day, smoothed", "deaths per day", 0, True),
    Metric("forecast", "totdea", "Forecast of all deaths so far", "deaths", 0, True),
    Metric("forecast", "totdea_smoothed", "Forecast of all deaths so far, smoothed", "deaths", 0, True),
    Metric("forecast", "est_infections", "Estimated infections", "people per day", 0, True),
    Metric("forecast", "total_tests", "Tests per day", "tests per day", 0, True),
)


def names(source: str, state_only: bool | None = None) -> tuple[str, ...]:
    """The metrics of ``source``, in catalog order, or only those that have or lack county values."""
    return tuple(m.metric for m in CATALOG if m.source == source and state_only in (None, m.state_only))
