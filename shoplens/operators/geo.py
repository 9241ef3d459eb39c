"""Location enrichment: postal-code geocoding and point-in-polygon zone assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import point_in_polygon


def geocode(df: DataFrame, places: DataFrame, key: Sequence[str] = ("zipcode", "state")) -> DataFrame:
    """Add home_lat and home_lon from ``places`` (``key`` columns, Lat, Long), null where it has no row.

    Repeated places count once. ``df`` may have its own Lat and Long.
    """
    p = places.dropDuplicates(list(key)).select(*key, F.col("Lat").alias("home_lat"), F.col("Long").alias("home_lon"))
    return df.join(p, list(key), "left")


def assign_zone(df: DataFrame, lon: str, lat: str, zones: DataFrame, cell_deg: float = 1.0,
                zone_col: str = "zone", ring_col: str = "ring") -> DataFrame:
    """Zone name of each row's coordinates from polygons ``zones`` (zone, ring).

    Each distinct point is tested once: points and polygon bounding boxes are
    keyed by grid cell and equi-joined, the ray-crossing test runs as a
    residual, and the smallest zone name wins where polygons overlap or meet.
    Rows with null coordinates or outside every polygon get a null zone, and a
    ring with a null corner or coordinate holds nothing.
    """
    cell = F.lit(cell_deg)
    zones = zones.where(F.forall(ring_col, lambda p: p["lon"].isNotNull() & p["lat"].isNotNull()))
    z = zones.select(zone_col, ring_col,
                     F.array_min(F.transform(ring_col, lambda p: p["lon"])).alias("_x0"),
                     F.array_max(F.transform(ring_col, lambda p: p["lon"])).alias("_x1"),
                     F.array_min(F.transform(ring_col, lambda p: p["lat"])).alias("_y0"),
                     F.array_max(F.transform(ring_col, lambda p: p["lat"])).alias("_y1"))
    z = z.withColumn("_cx", F.explode(F.sequence(F.floor(F.col("_x0") / cell), F.floor(F.col("_x1") / cell)))) \
         .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("_y0") / cell), F.floor(F.col("_y1") / cell))))
    pts = df.select(F.col(lon).alias("_lon"), F.col(lat).alias("_lat")) \
        .where(F.col("_lon").isNotNull() & F.col("_lat").isNotNull()).distinct() \
        .withColumn("_cx", F.floor(F.col("_lon") / cell)).withColumn("_cy", F.floor(F.col("_lat") / cell))
    hit = pts.join(z, ["_cx", "_cy"]) \
        .where(point_in_polygon(F.col("_lon"), F.col("_lat"), F.col(ring_col))) \
        .groupBy("_lon", "_lat").agg(F.min(zone_col).alias(zone_col))
    cond = (df[lon] == hit["_lon"]) & (df[lat] == hit["_lat"])
    return df.join(hit, cond, "left").drop("_lon", "_lat")
