"""Ordered, case-sensitive, unanchored name rewrites used to match county names.

Feeds spell county names differently from the census.  Each rule list is
applied in order; every occurrence of the search text is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Census county names compared with the activity feed: these suffixes are removed, in this order.
CENSUS_FOR_ACTIVITY = [
    (" city", ""),
    (" Municipality", ""),
    (" Census Area", ""),
    (" City and Borough", ""),
    (" Borough", ""),
]

# Activity feed county names: remove " Borough", then one spelling fix.
ACTIVITY_NAMES = [
    (" Borough", ""),
    ("La Salle Parish", "LaSalle Parish"),
]

# Driving feed county names: lower-case " City", then restore the names that keep the capital.
DRIVING_NAMES = [
    (" City", " city"),
    (" city and Borough", " City and Borough"),
    ("Carson city", "Carson City"),
    ("James city County", "James City County"),
]


def rewrite(name: Column | str, rules: list[tuple[str, str]]) -> Column:
    """Apply ordered literal replacements to a string column."""
    c = F.col(name) if isinstance(name, str) else name
    for search, repl in rules:
        c = F.replace(c, F.lit(search), F.lit(repl))
    return c


def census_name_for_activity(name: Column | str) -> Column:
    return rewrite(name, CENSUS_FOR_ACTIVITY)


def activity_name(name: Column | str) -> Column:
    return rewrite(name, ACTIVITY_NAMES)


def driving_name(name: Column | str) -> Column:
    return rewrite(name, DRIVING_NAMES)
