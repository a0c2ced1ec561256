"""Polygon feature layers stored as GeoJSON text.

A layer is read from GeoJSON lines (one ``Feature`` per line) or from a
GeoJSON ``FeatureCollection`` file; geometries become the nested-array form
used by the spatial operators, with their bounding boxes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincanopy.functions import geometry as geo
from raincanopy.operators.spatial import with_bbox


def features_from_text(lines: DataFrame, text: str = "value") -> DataFrame:
    """Parse one GeoJSON Feature per row into ``properties`` (JSON text),
    ``geom`` (Polygon promoted to a one-part MultiPolygon) and the box."""
    parsed = lines.select(
        F.get_json_object(F.col(text), "$.properties").alias("properties"),
        geo.parse_geojson(F.get_json_object(F.col(text), "$.geometry")).alias("geom"),
    ).where(F.col("geom").isNotNull())
    return with_bbox(parsed)


def read_geojson_lines(spark: SparkSession, path: str) -> DataFrame:
    """A GeoJSON-lines file or folder as a feature table."""
    return features_from_text(spark.read.text(path))


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """A GeoJSON FeatureCollection file as a feature table.

    The document is read whole by one task (``wholetext``), so this suits
    boundary files; large layers belong in GeoJSON lines.
    """
    doc = spark.read.option("wholetext", True).text(path)
    features = doc.select(F.explode(F.from_json(F.get_json_object("value", "$.features"), "array<string>")).alias("value"))
    return features_from_text(features)
