"""Exact k-nearest-neighbour search in the unit cube, without a cross join.

Adjacent points on a Z-order curve give each point an upper bound on the distance to its k-th
neighbour. An equi-join on grid cells of about that width then finds all points within the bound,
so the grid resolution adapts to the local density.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from feltmill.functions.sql import add_columns, named, over, struct
from feltmill.operators.firsts import top_n_per_key
from feltmill.operators.joins import HotKeys, lookup_join
from feltmill.operators.running import with_range_blocks
from feltmill.sources.scratch import materialize, materialize_with_metrics

# The minimum cell width is 2 ** -_FINEST_LEVEL.
_FINEST_LEVEL = 20


def find_nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``key`` as neighbour_rank, neighbour and distance.

    Ties are broken by the lower key. Points with identical coordinates share one query, and only the
    first ``k + 1`` of them are kept as candidates, since no result can need more.
    """
    points = materialize(points.select(key, *axes))
    k_with_self = k + 1
    candidates = top_n_per_key(points, axes, [key], k_with_self, "copy_no")
    candidates = with_range_blocks(add_columns(candidates, z=_z_order_expr(axes)), "z")
    queries, levels = materialize_with_metrics(
        _with_search_radius(candidates, key, axes, k_with_self).filter("copy_no = 1"),
        coarsest="coalesce(min(level), 0)",
        finest="coalesce(max(level), 0)",
    )

    cell_columns = [f"{axis}_cell" for axis in axes]
    for axis, cell_column in zip(axes, cell_columns, strict=True):
        min_cell, max_cell = (
            f"floor(({axis} {sign} radius) * pow(2, level))" for sign in "-+"
        )
        queries = add_columns(
            queries, **{cell_column: f"explode(sequence({min_cell}, {max_cell}))"}
        )
    grid_index = candidates.selectExpr(
        f"{key} AS neighbour",
        f"{struct(*axes)} AS other",
        f"explode(sequence({levels['coarsest']}, {levels['finest']})) AS level",
    )
    grid_index = add_columns(
        grid_index,
        **{f"{axis}_cell": f"floor(other.{axis} * pow(2, level))" for axis in axes},
    )

    # Salt the join, since one cell of a coarse grid can hold most of the points.
    candidate_pairs = HotKeys(grid_index, ["level", *cell_columns]).join(
        grid_index, queries
    )
    distances = add_columns(candidate_pairs, distance=_distance_expr("other", axes))
    nearest = top_n_per_key(
        distances.filter("distance <= radius"),
        axes,
        ["distance", "neighbour"],
        k_with_self,
        "place",
    )
    neighbour_lists = nearest.groupBy(*axes).agg(
        *named(nearest="sort_array(collect_list(struct(distance, neighbour)))")
    )
    neighbours_expr = (
        f"slice(filter(nearest, found -> found.neighbour <> {key}), 1, {k})"
    )
    return (
        lookup_join(points, neighbour_lists, axes)
        .selectExpr(key, f"posexplode({neighbours_expr}) AS (place, found)")
        .selectExpr(
            key, "place + 1 AS neighbour_rank", "found.neighbour", "found.distance"
        )
    )


def _with_search_radius(
    candidates: DataFrame, key: str, axes: Sequence[str], k_with_self: int
) -> DataFrame:
    """Compute each point's search radius and the grid level whose cells are at least that wide."""
    frame = f"ROWS BETWEEN {4 * k_with_self} PRECEDING AND {4 * k_with_self} FOLLOWING"
    with_nearby = add_columns(
        candidates,
        nearby=f"collect_list({struct(*axes)}) {over(['block'], ['z', key], frame)}",
    )
    distances_expr = (
        f"sort_array(transform(nearby, other -> {_distance_expr('other', axes)}))"
    )
    diagonal = math.sqrt(len(axes))
    with_radius = add_columns(
        with_nearby,
        radius=f"coalesce(get({distances_expr}, {k_with_self - 1}), {diagonal}D) + 1e-12",
    )
    level_expr = f"CAST(least(floor(-log2(radius)), {_FINEST_LEVEL}) AS int)"
    return with_radius.selectExpr(*axes, "copy_no", "radius", f"{level_expr} AS level")


def _z_order_expr(axes: Sequence[str]) -> str:
    """Return SQL for the Z-order value, which interleaves the leading bits of all coordinates."""
    bits_per_axis = 48 // len(axes)
    return " | ".join(
        f"shiftleft(floor({axis} * {2**bits_per_axis - 1}) & {1 << bit}, {bit * (len(axes) - 1) + axis_index})"
        for axis_index, axis in enumerate(axes)
        for bit in range(bits_per_axis)
    )


def _distance_expr(other: str, axes: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'pow({axis} - {other}.{axis}, 2)' for axis in axes)})"
