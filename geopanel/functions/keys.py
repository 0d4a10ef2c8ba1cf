"""Region keys.

A region key (fips) is 0 for the nation, the state code for a state and
``state_code * 1000 + county_code`` for a county.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NATION_FIPS = 0
# State keys are below this bound; county keys are state * 1000 + county.
STATE_KEY_LIMIT = 100
COUNTY_FACTOR = 1000
# Keys of the fifty states and the district in the state snapshot feed.
STATE_FIPS_MIN = 1
STATE_FIPS_MAX = 56
# Territory state codes; their counties are 60000 and above.
TERRITORY_FIPS_MIN = 60
TERRITORY_FIPS_MAX = 78
TERRITORY_COUNTY_MIN = 60000
# The district is both a state and a county.
DISTRICT_STATE_FIPS = 11
DISTRICT_COUNTY_FIPS = 11001

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integral(value: Column | str) -> Column:
    """True for a finite, non-NaN double with no fractional part."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.rint(v) == v)


def integral_key(value: Column | str, lo: int | None = None, hi: int | None = None) -> Column:
    """A double key such as ``27027.0`` as an int; NULL when not integral or out of range."""
    v = _col(value)
    cond = is_integral(v) & v.between(_INT_MIN if lo is None else lo, _INT_MAX if hi is None else hi)
    return F.when(cond, v.cast("int"))


def region_key(state_code: Column | str = "state_code", county_code: Column | str = "county_code") -> Column:
    """Census codes to the region key: the state code on a state row, else state*1000+county."""
    s, c = _col(state_code), _col(county_code)
    return F.when(c == 0, s).otherwise(s * COUNTY_FACTOR + c).cast("int")


def map_id(fips: Column | str, is_state: Column) -> Column:
    """Zero-padded map id: two digits for a state, five for a county."""
    f = _col(fips)
    return F.when(is_state, F.format_string("%02d", f)).otherwise(F.format_string("%05d", f))


def postal_from_iso(iso_code: Column | str) -> Column:
    """The two letters after ``US-`` of an ISO 3166-2 subdivision code; NULL otherwise."""
    c = _col(iso_code)
    return F.when(c.startswith("US-") & (F.length(c) >= 5), F.substring(c, 4, 2))
