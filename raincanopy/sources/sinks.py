"""Writers for the tables the jobs publish, and their scans back.

Every job writes to a fresh folder and never overwrites a path that the same
plan reads, so a failed run leaves the previous state readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincanopy.functions.geometry import geometry_wkt
from raincanopy.operators.grid import geom_to_geojson

LAYER_COLUMNS = [
    "id",
    "lat",
    "lng",
    "radolan_sum",
    "age",
    "watering_sum",
    "total_water_sum_liters",
    "is_adopted_by_users",
    "district",
]

LAYER_SCHEMA = (
    "id string, lat double, lng double, radolan_sum double, age int, watering_sum double, "
    "total_water_sum_liters double, is_adopted_by_users boolean, district string"
)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a scan of what was written."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Marks a quoted empty field on reading, so that it comes back as an empty
# string while an unquoted empty field comes back as NULL.
_EMPTY_MARK = "\u0000"


def export_layer_csv(layer: DataFrame, path: str) -> DataFrame:
    """Write the nine layer columns as standard CSV with a header.

    Fields are quoted where needed, with quotes doubled inside them; NULL is
    an empty field and an empty string a quoted empty field; booleans print
    as ``true``/``false``.  Returns the layer read back from the CSV with its
    declared types.
    """
    (
        layer.select(*LAYER_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return read_layer_csv(layer.sparkSession, path)


def read_layer_csv(spark, path: str) -> DataFrame:
    """Read a layer CSV written by :func:`export_layer_csv` with its declared types."""
    raw = (
        spark.read.option("header", True)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(LAYER_SCHEMA)
        .csv(path)
    )
    text = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    return raw.select(*[
        F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if c in text else F.col(c)
        for c in raw.columns
    ])


def export_geojson_features(df: DataFrame, path: str, geometry: str, properties: list[str]) -> DataFrame:
    """Write one GeoJSON Feature per line; ``geometry`` holds GeoJSON text."""
    props = F.to_json(F.struct(*properties))
    line = F.format_string(
        '{"type":"Feature","geometry":%s,"properties":%s}', F.col(geometry), props
    )
    df.select(line.alias("value")).write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path)


def export_features(df: DataFrame, path: str, geom: str = "geom", properties: list[str] | None = None,
                    fmt: str = "geojson", decimals: int = 5) -> DataFrame:
    """Write a feature table with a nested-array geometry column.

    ``fmt="geojson"`` writes one GeoJSON Feature per line; ``fmt="wkt"``
    writes ``wkt`` text (coordinates rounded to ``decimals``) beside the
    properties as CSV with a header.  Returns the written rows read back.
    """
    props = properties or [c for c in df.columns if c != geom]
    if fmt == "geojson":
        shaped = df.select(*props, geom_to_geojson(geom).alias("_geojson"))
        return export_geojson_features(shaped, path, "_geojson", props)
    if fmt == "wkt":
        shaped = df.select(*props, geometry_wkt(F.col(geom), decimals).alias("wkt"))
        shaped.write.mode("overwrite").option("header", True).csv(path)
        return df.sparkSession.read.option("header", True).csv(path)
    raise ValueError(f"unknown feature format: {fmt}")
