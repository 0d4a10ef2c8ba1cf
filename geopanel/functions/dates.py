"""Date parsing and formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot files are named MM-DD-YYYY.csv; the name is the report date.
SNAPSHOT_NAME_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\.csv$"
SNAPSHOT_DATE_FORMAT = "MM-dd-yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"
# Report dates are shown as e.g. "June 01, 2020".
LABEL_DATE_FORMAT = "MMMM dd, yyyy"

# The county-level snapshot era starts on this date.
COUNTY_ERA_START = "2020-03-22"
# Before this date US rows of the world file carry free-text place names.
FREE_TEXT_ERA_END = "2020-03-10"
# From this date states have their own snapshot files.
STATE_FILE_ERA_START = "2020-04-12"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_date(file_name: Column | str = "snapshot_file") -> Column:
    """Report date of a snapshot file name ``MM-DD-YYYY.csv``; NULL otherwise."""
    name = _col(file_name)
    return F.when(
        name.rlike(SNAPSHOT_NAME_PATTERN),
        F.try_to_date(F.substring(name, 1, 10), SNAPSHOT_DATE_FORMAT),
    )


def iso_date(text: Column | str) -> Column:
    """Strict ISO ``yyyy-MM-dd`` text to date; blank or invalid text gives NULL."""
    return F.try_to_date(_col(text), ISO_DATE_FORMAT)


def invalid_date_text(text: Column | str) -> Column:
    """True when the text is non-blank but does not parse as an ISO date."""
    t = _col(text)
    return (
        t.isNotNull()
        & (F.trim(t) != F.lit(""))
        & iso_date(t).isNull()
    )


def date_label(d: Column | str) -> Column:
    """Long English label of a date, e.g. ``June 01, 2020``."""
    return F.date_format(_col(d), LABEL_DATE_FORMAT)
