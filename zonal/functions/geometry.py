"""Point-in-polygon predicates as SQL higher-order expressions.

Edges are structs ``(x1, y1, x2, y2)``. A point is inside a polygon when a
ray from it towards +x crosses the polygon's edges an odd number of times
(half-open rule on y, so a vertex on the ray is counted once), and it is on
the boundary when it lies on an edge or vertex. Holes and separate parts
follow from the parity rule, since all rings of a zone share one edge list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance of the collinearity test: far above the rounding of a
# 2x2 determinant of doubles, far below any real distance between a point and an edge.
COLLINEAR_TOLERANCE = 1e-12


def crossing_sql(px: str, py: str, e: str) -> str:
    """1 when edge ``e`` crosses the ray from (px, py) towards +x, else 0."""
    return (f"IF(({e}.y1 > {py}) <> ({e}.y2 > {py}) AND "
            f"{px} < {e}.x1 + ({py} - {e}.y1) * ({e}.x2 - {e}.x1) / ({e}.y2 - {e}.y1), 1, 0)")


def on_edge_sql(px: str, py: str, e: str) -> str:
    """True when (px, py) lies on edge ``e`` (end points included)."""
    dx, dy = f"({e}.x2 - {e}.x1)", f"({e}.y2 - {e}.y1)"
    ux, uy = f"({px} - {e}.x1)", f"({py} - {e}.y1)"
    return (f"({px} BETWEEN least({e}.x1, {e}.x2) AND greatest({e}.x1, {e}.x2) AND "
            f"{py} BETWEEN least({e}.y1, {e}.y2) AND greatest({e}.y1, {e}.y2) AND "
            f"abs({dx} * {uy} - {dy} * {ux}) <= {COLLINEAR_TOLERANCE} * "
            f"(abs({dx} * {uy}) + abs({dy} * {ux})))")


def strictly_inside_sql(px: str, py: str, edges: str, tag: str = "e") -> str:
    """True when (px, py) is inside an odd number of rings and on none of their edges."""
    cross = crossing_sql(px, py, tag)
    on_edge = on_edge_sql(px, py, tag)
    return (f"(NOT exists({edges}, {tag} -> {on_edge}) AND "
            f"aggregate({edges}, 0, (acc_{tag}, {tag}) -> acc_{tag} + {cross}) % 2 = 1)")


def meets_box(west: Column, south: Column, east: Column, north: Column, e: Column, margin: float) -> Column:
    """True unless edge ``e`` stays more than ``margin`` away from the box: beside it, or with all of it on one side."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    off = dx * ((south + north) / 2 - e["y1"]) - dy * ((west + east) / 2 - e["x1"])
    return ((F.greatest(e["x1"], e["x2"]) >= west - margin) & (F.least(e["x1"], e["x2"]) <= east + margin)
            & (F.greatest(e["y1"], e["y2"]) >= south - margin) & (F.least(e["y1"], e["y2"]) <= north + margin)
            & (F.abs(off) <= F.abs(dx) * ((north - south) / 2 + margin) + F.abs(dy) * ((east - west) / 2 + margin)))
