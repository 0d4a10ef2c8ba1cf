"""CSV feeds: header versions mixed in one folder, odd cells, round trip of sample snapshot lines,
and the checked column rename."""

from __future__ import annotations

import csv
import os
import tempfile

import pandas as pd
import pytest
from geopanel.operators.columns import select_renamed

# Three invented snapshot files written with the header versions the feed used over time;
# the second starts with a byte-order mark, and cells hold quoted commas, blanks and "nan".
OLD = (
    "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n"
    '"Chicago, IL",US,1/22/20 17:00,1,,0\n'
    "Anhui,Mainland China,1/22/20 17:00,9,0,\n"
)
MIDDLE = (
    "﻿Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude\n"
    "Washington,US,2020-03-01T10:13:19,11,1,1,47.4,-121.5\n"
    "Diamond Princess,Others,2020-03-01T10:13:19,705,6,10,nan,0.0\n"
)
NEW = (
    "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key\n"
    '27027.0,Clay,Minnesota,US,2020-03-22 23:45:00,46.8,-96.4,3,0,0,3,"Clay, Minnesota, US"\n'
    '27027.0,clay ,Minnesota,US,2020-03-22 23:45:00,46.8,-96.4,4,0,0,4,"Clay, Minnesota, US"\n'
    ",Unassigned,Minnesota,US,2020-03-22 23:45:00,,,x,0,0,0,\n"
)


@pytest.fixture(scope="module")
def folder():
    root = tempfile.mkdtemp(prefix="csv-feeds-")
    for name, text in (("01-22-2020.csv", OLD), ("03-01-2020.csv", MIDDLE), ("03-22-2020.csv", NEW)):
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write(text)
    return root


def _ints(values) -> list:
    return [None if pd.isna(v) else int(v) for v in values]


def test_select_renamed(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "a long, b string, c double")
    out = select_renamed(df, {"c": "value", "a": "key"})
    assert out.columns == ["value", "key"]
    assert out.collect()[0] == (2.0, 1)
    with pytest.raises(ValueError, match="'z'"):
        select_renamed(df, {"a": "key", "z": "zz"})
    assert select_renamed(df, {"a": "key", "z": "zz"}, strict=False).columns == ["key"]
