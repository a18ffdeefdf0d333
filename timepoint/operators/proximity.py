"""Distance-based spatial joins and clustering.

Points are indexed into cubic cells of a 3D Earth-centred grid. Unlike a latitude/longitude grid,
it needs no special handling at the poles or the antimeridian.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    explode,
    floor,
    radians,
    sequence,
    sin,
)

from timepoint.functions.geo import EARTH_RADIUS_M, distance_m
from timepoint.operators.graph import connected_components
from timepoint.operators.partitioning import salted_join
from timepoint.operators.ranking import first_per_key
from timepoint.workspace import materialize

_GRID_CELL_KEY = ["_x", "_y", "_z"]
_MARGIN_M = 0.01


def join_within_distance(
    points: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    salted: bool = False,
) -> DataFrame:
    """Join each point (``lat``, ``lon``) to the targets (``to_lat``, ``to_lon``) within ``radius_m``.

    Targets are replicated to the eight grid cells their radius can overlap, so an equi-join matches
    each pair once. Adds ``distance_m``. Set ``salted`` if both sides can be skewed to one location.
    """
    padded_radius_m = radius_m + _MARGIN_M
    cell_size_m = 2 * padded_radius_m
    points = _with_grid_cell(points, cell_size_m)
    for cell_col, coord in zip(
        _GRID_CELL_KEY, _to_cartesian("to_lat", "to_lon"), strict=True
    ):
        cells = sequence(
            floor((coord - padded_radius_m) / cell_size_m),
            floor((coord + padded_radius_m) / cell_size_m),
        )
        targets = targets.withColumn(cell_col, explode(cells))
    join_keys = [*keys, *_GRID_CELL_KEY]
    pairs = (
        salted_join(points, targets, join_keys)
        if salted
        else points.join(targets, join_keys)
    )
    return (
        pairs.withColumn("distance_m", _distance_to_target())
        .filter(col("distance_m") <= radius_m)
        .drop(*_GRID_CELL_KEY)
    )


def cluster_by_distance(
    points: DataFrame, keys: Sequence[str], id_col: str, radius_m: float
) -> DataFrame:
    """Add ``cluster``, the minimum ``id_col`` reachable through hops of at most ``radius_m``.

    Grid cells are small enough that all points in a cell are within the radius of each other. The
    graph therefore uses cells as nodes, and one pair within the radius is enough to create an edge.
    This avoids enumerating all pairs in dense areas.
    """
    keys = list(keys)
    indexed = _with_grid_cell(points, (radius_m - _MARGIN_M) / math.sqrt(3))
    representatives = first_per_key(indexed, [*keys, *_GRID_CELL_KEY], [id_col])
    members = materialize(
        indexed.join(
            representatives.select(*keys, *_GRID_CELL_KEY, col(id_col).alias("node")),
            [*keys, *_GRID_CELL_KEY],
        ).drop(*_GRID_CELL_KEY)
    )
    target_exprs = [*keys, "node AS other", "lat AS to_lat", "lon AS to_lon"]
    distinct_points = members.select(*keys, "node", "lat", "lon").distinct()
    cell_targets = members.filter(col(id_col) == col("node")).selectExpr(*target_exprs)
    candidates = (
        join_within_distance(distinct_points, cell_targets, keys, 2 * radius_m)
        .filter("node < other")
        .select(*keys, "node", "other", "lat", "lon")
        .alias("place")
    )
    key_conditions = [
        col(f"place.{key}") == col(f"target.{key}") for key in [*keys, "other"]
    ]
    edges = candidates.join(
        distinct_points.selectExpr(*target_exprs).alias("target"),
        [*key_conditions, _distance_to_target() <= radius_m],
        "left_semi",
    )
    return (
        members.join(connected_components(edges, keys), [*keys, "node"], "left")
        .withColumn("cluster", coalesce("component", "node"))
        .drop("node", "component")
    )


def _to_cartesian(lat_col: str, lon_col: str) -> list[Column]:
    xy_radius = EARTH_RADIUS_M * cos(radians(lat_col))
    return [
        xy_radius * cos(radians(lon_col)),
        xy_radius * sin(radians(lon_col)),
        EARTH_RADIUS_M * sin(radians(lat_col)),
    ]


def _with_grid_cell(points: DataFrame, cell_size_m: float) -> DataFrame:
    cell_indices = [floor(coord / cell_size_m) for coord in _to_cartesian("lat", "lon")]
    return points.withColumns(dict(zip(_GRID_CELL_KEY, cell_indices, strict=True)))


def _distance_to_target() -> Column:
    return distance_m(col("lat"), col("lon"), col("to_lat"), col("to_lon"))
