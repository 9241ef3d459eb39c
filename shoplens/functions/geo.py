"""Great-circle distance as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0  # mean Earth radius used for haversine distances


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km; null when any coordinate is null.

    The root is clamped to 1 so rounding never pushes asin out of its domain.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    # clamp without least(): least() skips nulls and would turn a missing point into a distance
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def point_in_polygon(lon: Column, lat: Column, ring: Column) -> Column:
    """Whether a ring ARRAY<STRUCT<lon, lat>>, its border included, holds a point.

    Counts edges crossed by a ray running east from the point; odd means inside.
    Runs as a SQL higher-order function, so it stays in the JVM.
    """
    nxt = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    edges = F.arrays_zip(ring.alias("a"), nxt.alias("b"))

    def crosses(acc, e):
        ax, ay = e["a"]["lon"], e["a"]["lat"]
        bx, by = e["b"]["lon"], e["b"]["lat"]
        straddles = (ay > lat) != (by > lat)
        x_cross = ax + (lat - ay) * (bx - ax) / (by - ay)
        return acc + F.when(straddles & (lon < x_cross), 1).otherwise(0)

    def touches(e):
        ax, ay = e["a"]["lon"], e["a"]["lat"]
        bx, by = e["b"]["lon"], e["b"]["lat"]
        return (((bx - ax) * (lat - ay) == (by - ay) * (lon - ax)) & lon.between(F.least(ax, bx), F.greatest(ax, bx))
                & lat.between(F.least(ay, by), F.greatest(ay, by)))

    return (F.aggregate(edges, F.lit(0), crosses) % 2 == 1) | F.exists(edges, touches)
