"""Map boundaries from GeoJSON files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions import keys as K

COLLECTION = (
    "features array<struct<id: string, properties: struct<GEOID: string, NAME: string>, "
    "geometry: struct<coordinates: array<array<array<double>>>>>>"
)


def read_boundary_files(spark: SparkSession, path: str, level: Column) -> DataFrame:
    """One row per state or county of the feature collections under ``path``.

    ``level`` tells a file's level, such as a folder column ``level=county``.
    Returns level, ``map_id`` (GEOID with its leading zeros, else the feature's
    id), name and ``outline``: the polygon's rings as lists of [longitude,
    latitude].  Counties of territories are left out.
    """
    files = spark.read.schema(COLLECTION).option("multiLine", True).json(path)
    found = files.select(level.cast("string").alias("level"), F.explode("features").alias("f")).select(
        "level",
        F.coalesce("f.properties.GEOID", "f.id").alias("map_id"),
        F.col("f.properties.NAME").alias("name"),
        F.col("f.geometry.coordinates").alias("outline"),
    )
    territory = (F.col("level") == "county") & (F.col("map_id").try_cast("int") >= K.TERRITORY_COUNTY_MIN)
    return found.where(~F.coalesce(territory, F.lit(False)))
