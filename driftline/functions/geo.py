"""Planar geometry on WKT polygon text, as column expressions.

A polygon's outer ring is parsed into an ``array<struct<lon:double,lat:double>>`` once, and
a point is tested with the even-odd (ray casting) rule by an ``aggregate`` over the ring's
edges, so the test stays inside Spark's generated code.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

OUTER_RING = r"(?i)^\s*POLYGON\s*\(\s*\(([^()]*)\)"


def outer_ring(wkt: Column) -> Column:
    """The outer ring of a ``POLYGON`` (any letter case or spacing) as vertices, closed, or
    null unless every vertex is a 'lon lat' pair and at least three are distinct."""
    body = F.regexp_extract(wkt, OUTER_RING, 1)
    pairs = F.transform(F.split(F.regexp_replace(body, r"^\s+|\s+$", ""), r"\s*,\s*"), lambda p: F.split(p, r"\s+"))
    verts = F.transform(
        pairs,
        lambda p: F.struct(
            F.when(F.size(p) == 2, F.try_element_at(p, F.lit(1)).try_cast("double")).alias("lon"),
            F.when(F.size(p) == 2, F.try_element_at(p, F.lit(2)).try_cast("double")).alias("lat"),
        ),
    )
    all_ok = F.forall(verts, lambda v: v["lon"].isNotNull() & v["lat"].isNotNull())
    closed = F.when(
        F.element_at(verts, 1) == F.element_at(verts, -1), verts
    ).otherwise(F.concat(verts, F.array(F.element_at(verts, 1))))
    valid = wkt.rlike(OUTER_RING) & all_ok & (F.size(F.array_distinct(verts)) >= 3)
    return F.when(valid, closed)


def ring_bounds(ring: Column) -> Column:
    """The ring's bounding box as ``struct(min_lon, max_lon, min_lat, max_lat)``."""
    lons = F.transform(ring, lambda v: v["lon"])
    lats = F.transform(ring, lambda v: v["lat"])
    return F.struct(F.array_min(lons).alias("min_lon"), F.array_max(lons).alias("max_lon"),
                    F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat"))


def inside_ring(lon: Column, lat: Column, ring: Column, bounds: Column | None = None) -> Column:
    """Even-odd rule: True when the point crosses an odd number of ring edges to its right.

    With ``bounds`` (see :func:`ring_bounds`, computed once per polygon) points outside the
    bounding box are answered without walking the ring.
    """
    walk = _walk(lon, lat, ring)
    if bounds is None:
        return walk
    in_box = (lon >= bounds["min_lon"]) & (lon <= bounds["max_lon"]) & (lat >= bounds["min_lat"]) & (lat <= bounds["max_lat"])
    return F.when(in_box, walk).otherwise(F.lit(False))


def _walk(lon: Column, lat: Column, ring: Column) -> Column:
    n = F.size(ring)

    def step(acc: Column, i: Column) -> Column:
        a = F.element_at(ring, i)
        b = F.element_at(ring, i + 1)
        straddles = (a["lat"] > lat) != (b["lat"] > lat)
        x_cross = (b["lon"] - a["lon"]) * (lat - a["lat"]) / (b["lat"] - a["lat"]) + a["lon"]
        return F.when(straddles & (lon < x_cross), ~acc).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(False), step)


def points_in_ring(lon: np.ndarray, lat: np.ndarray, ring_lon: np.ndarray, ring_lat: np.ndarray) -> np.ndarray:
    """The test of :func:`inside_ring` for many points and one closed ring, as arrays."""
    inside = np.zeros(len(lon), bool)
    for ax, ay, bx, by in zip(ring_lon[:-1], ring_lat[:-1], ring_lon[1:], ring_lat[1:], strict=True):
        if ay != by:
            inside ^= ((ay > lat) != (by > lat)) & (lon < (bx - ax) * (lat - ay) / (by - ay) + ax)
    return inside
