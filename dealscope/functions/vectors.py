"""SQL expression builders for 3D vector arithmetic on double columns.

A face's vertices use the columns ``x0`` to ``z2``, and a bounding box uses ``x_min`` to ``z_max``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
NORMAL_COLUMNS = ("nx", "ny", "nz")
COLOUR_COLUMNS = ("r", "g", "b")
CROSS_PRODUCT_COLUMNS = ("cross_x", "cross_y", "cross_z")


def length(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"


def normalise_vector(components: Sequence[str]) -> list[str]:
    """Scale a vector to unit length. A zero or null vector becomes (0, 0, 0)."""
    return [
        f"coalesce(try_divide({component}, {length(components)}), 0)"
        for component in components
    ]


def face_cross_product() -> dict[str, Column]:
    """Return the cross product of the two edges from a face's first vertex, keyed by ``CROSS_PRODUCT_COLUMNS``."""
    components = [
        f"({a}1 - {a}0) * ({b}2 - {b}0) - ({b}1 - {b}0) * ({a}2 - {a}0)"
        for a, b in ("yz", "zx", "xy")
    ]
    return dict(zip(CROSS_PRODUCT_COLUMNS, map(F.expr, components)))


def face_area() -> str:
    return f"{length(CROSS_PRODUCT_COLUMNS)} / 2"


def all_not_null(columns: Iterable[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def bounding_box() -> list[Column]:
    """Return the min and max aggregates for the axis-aligned bounding box of a group of points."""
    return [
        F.expr(f"{agg}({axis}) AS {axis}_{agg}")
        for axis in AXES
        for agg in ("min", "max")
    ]


def extent(axis: str) -> str:
    return f"({axis}_max - {axis}_min)"


def centre(axis: str) -> str:
    return f"(({axis}_min + {axis}_max) / 2)"


def diagonal() -> str:
    return length(map(extent, AXES))


def longest_side() -> str:
    return f"greatest({', '.join(map(extent, AXES))})"
