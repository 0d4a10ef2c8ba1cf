"""Snapshot files with changing headers, broken lines, archives and GeoJSON boundaries, read from small files made here."""

from __future__ import annotations

import json
import zipfile

from pyspark.sql import functions as F

from geopanel.sources import archives, geojson


def test_boundaries_keep_leading_zeros_and_leave_territories_out(spark, tmp_path):
    ring = [[-1.5, 2], [3, 4.25], [-1.5, 2]]

    def collection(*features):
        shape = {"type": "Polygon", "coordinates": [ring]}
        return json.dumps({"type": "FeatureCollection", "features": [{"type": "Feature", "geometry": shape, **f} for f in features]}, indent=1)

    for level, text in {
        "state": collection({"id": "01", "properties": {"NAME": "Ñandú"}}, {"properties": {"GEOID": "72", "NAME": "P"}}),
        "county": collection({"properties": {"GEOID": "01001", "NAME": "A"}}, {"properties": {"GEOID": "72001", "NAME": "B"}}),
    }.items():
        (tmp_path / f"level={level}").mkdir()
        (tmp_path / f"level={level}" / "all.json").write_text(text, encoding="utf-8")
    rows = geojson.read_boundary_files(spark, str(tmp_path), F.col("level")).collect()
    assert sorted(tuple(r)[:3] for r in rows) == [("county", "01001", "A"), ("state", "01", "Ñandú"), ("state", "72", "P")]
    assert rows[0]["outline"] == [[[float(x) for x in point] for point in ring]]


def test_archives_are_read_alike_whether_held_or_opened_in_place(spark, tmp_path):
    rows = [(f"p{i}", str(i) if i % 3 else "") for i in range(5000)]
    for number, part in enumerate((rows[:2000], rows[2000:])):
        with zipfile.ZipFile(tmp_path / f"a{number}.zip", "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("x/notes.txt", "daily")
            archive.writestr("x/other.csv", "place,value\nno,1\n")
            archive.writestr("x/daily.csv", "value,place\n" + "".join(f"{v},{p}\n" for p, v in part))
    with zipfile.ZipFile(tmp_path / "none.zip", "w") as archive:
        archive.writestr("other.csv", "place\nno\n")
    for held in (0, 1 << 20):
        found = archives.read_zip_member(spark, str(tmp_path), "daily", ["place", "value", "absent"], held_bytes=held).collect()
        assert sorted((r["place"], r["value"] or "") for r in found) == sorted(rows)
        assert {r["member"] for r in found} == {"x/daily.csv"} and {r["absent"] for r in found} == {None}
