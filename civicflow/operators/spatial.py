"""Point-in-polygon join without a spatial library.

Polygons are ``array<array<struct<x, y>>>`` rings (outer boundaries, holes and
separate parts alike).  A point lies in a polygon when it is on any ring
(edge or vertex, compared exactly) or inside an odd number of rings; the
parity of the total ray crossings over all rings decides the latter, which
handles holes and multi-part polygons without knowing which ring is which.

Scaling: each polygon is listed once per grid cell its bounding box touches,
each point falls in exactly one cell, and the two sides meet in an equi-join
on the cell.  The polygon side is a bounded dimension and is broadcast after
a size check (beyond it the planner shuffles both sides by cell, and adaptive
execution splits a hot cell).  The exact test runs as built-in higher-order
functions inside the join condition, so unmatched points survive the left
join with NULL polygon columns in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.operators.joins import checked_broadcast

# Polygon-cell rows (each carrying its polygon's edges) shipped whole to every task at most.
POLYGON_CELL_LIMIT = 500_000


def ring_edges(rings: Column) -> Column:
    """All edges of all rings as structs (x1, y1, x2, y2)."""
    def ring(r: Column) -> Column:
        idx = F.sequence(F.lit(0), F.size(r) - 2)
        edges = F.transform(idx, lambda i: F.struct(
            r[i]["x"].alias("x1"), r[i]["y"].alias("y1"), r[i + 1]["x"].alias("x2"), r[i + 1]["y"].alias("y2")))
        return F.when(F.size(r) >= 2, edges).otherwise(F.array().cast(
            "array<struct<x1:double,y1:double,x2:double,y2:double>>"))
    return F.flatten(F.transform(rings, ring))


def point_in_edges(px: Column, py: Column, edges: Column) -> Column:
    """True when (px, py) is on an edge or inside an odd number of rings."""
    def on_edge(e: Column) -> Column:
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return ((cross == 0)
                & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
                & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))

    def crosses(e: Column) -> Column:
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = F.try_divide((e["x2"] - e["x1"]) * (py - e["y1"]), e["y2"] - e["y1"]) + e["x1"]
        return straddles & (px < x_at)

    return F.exists(edges, on_edge) | (F.size(F.filter(edges, crosses)) % 2 == 1)


def polygon_cells(polygons: DataFrame, key: str, rings: str, cell_size: float) -> DataFrame:
    """One row per polygon and grid cell of its bounding box, with its edges."""
    xs = F.transform(F.flatten(F.col(rings)), lambda p: p["x"])
    ys = F.transform(F.flatten(F.col(rings)), lambda p: p["y"])
    boxed = polygons.select(
        key, ring_edges(F.col(rings)).alias("_edges"),
        F.array_min(xs).alias("_minx"), F.array_max(xs).alias("_maxx"),
        F.array_min(ys).alias("_miny"), F.array_max(ys).alias("_maxy"))
    c = F.lit(float(cell_size))
    return boxed.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("_minx") / c), F.floor(F.col("_maxx") / c))).alias("_cx")).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("_miny") / c), F.floor(F.col("_maxy") / c))).alias("_cy"))


def default_cell_size(polygons: DataFrame, rings: str) -> float:
    """Median bounding-box extent of the polygons: about one cell per polygon."""
    xs = F.transform(F.flatten(F.col(rings)), lambda p: p["x"])
    ys = F.transform(F.flatten(F.col(rings)), lambda p: p["y"])
    extent = F.greatest(F.array_max(xs) - F.array_min(xs), F.array_max(ys) - F.array_min(ys))
    row = polygons.select(F.percentile_approx(extent, 0.5).alias("e")).first()
    value = row["e"] if row is not None else None
    return float(value) if value and value > 0 else 1.0


def point_in_polygon_join(points: DataFrame, x: str, y: str, polygons: DataFrame, key: str,
                          rings: str, cell_size: float | None = None) -> DataFrame:
    """Left join of points to every polygon that contains them.

    A point on an edge shared by two polygons gets two rows; a point in no
    polygon one row with NULL ``key``.  Points with NULL coordinates are kept
    unmatched.  Output: the point columns plus ``key``.
    """
    size = cell_size or default_cell_size(polygons, rings)
    cells = polygon_cells(polygons, key, rings, size)
    c = F.lit(float(size))
    pts = points.withColumn("_pcx", F.floor(F.col(x) / c)).withColumn("_pcy", F.floor(F.col(y) / c))
    px, py = pts[x], pts[y]
    cond = ((pts["_pcx"] == cells["_cx"]) & (pts["_pcy"] == cells["_cy"])
            & (px >= cells["_minx"]) & (px <= cells["_maxx"]) & (py >= cells["_miny"]) & (py <= cells["_maxy"])
            & point_in_edges(px, py, cells["_edges"]))
    joined = pts.join(checked_broadcast(cells, POLYGON_CELL_LIMIT), cond, "left")
    return joined.select(*[pts[col] for col in points.columns], cells[key])
