"""Area layers in GeoJSON, with areas of several parts and areas with holes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FEATURE = ("type string, geometry struct<type:string,coordinates:string>, "
            "properties struct<lga_code:string,lga_name:string,state_code:string,area_sqkm:double>")
_POLYGONS = "array<array<array<array<double>>>>"


def read_area_geojson(spark: SparkSession, path: str, pretty: bool = False) -> DataFrame:
    """One row for each feature with a polygon: its properties, numbers of parts, holes and points, and its outline.

    An outline lists the polygons, each a list of rings with the outer one
    first, each a list of points in file order.  A line of a file holds a
    feature or a collection of them.  With ``pretty``, a file is a single
    collection over many lines; one task reads it, so a large layer should
    then come as several files.  Features without a polygon are left out.
    """
    features = spark.read.schema(f"features array<struct<{_nested(_FEATURE)}>>, {_FEATURE}").option("multiLine", pretty).json(path)
    single = F.array(F.struct("type", "geometry", "properties"))
    rows = features.select(F.inline(F.coalesce("features", single)))
    # A polygon is read like one of several parts.
    text = F.col("geometry.coordinates")
    polygons = (F.when(F.col("geometry.type") == "MultiPolygon", text)
                .when(F.col("geometry.type") == "Polygon", F.concat(F.lit("["), text, F.lit("]"))))
    read = rows.select("properties.*", F.from_json(polygons, _POLYGONS).alias("polygons")).filter("polygons is not null")
    outline = F.transform("polygons", lambda rings: F.transform(rings, lambda ring: F.transform(
        ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))))
    rings = F.flatten("outline")
    return read.withColumn("outline", outline).select(
        "lga_code", "lga_name", "state_code", "area_sqkm", F.size("outline").alias("parts"),
        (F.size(rings) - F.size("outline")).alias("holes"), F.size(F.flatten(rings)).alias("points"), "outline")


def _nested(columns: str) -> str:
    """Columns of a table as fields of a struct."""
    return ", ".join(f"{name}:{kind}" for name, kind in (c.split(" ", 1) for c in columns.split(", ")))
