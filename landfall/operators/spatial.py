"""Spatial distance joins implemented as equi-joins on grid cells.

Points are converted to vectors on the unit sphere, and space is partitioned into cubic cells whose side is
twice the search radius. A point's search sphere then overlaps at most eight cells, even at the poles or the
antimeridian. The grid only generates candidate pairs, which are then filtered by haversine distance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct, when

from landfall.functions.geo import (
    chord_length,
    great_circle_km,
    unit_vector,
    has_valid_coordinates,
)
from landfall.runtime.sizing import guard_exploded_broadcast

AXES = ("x", "y", "z")
CELLS_PER_SEARCH = 2 ** len(AXES)
# Tolerance on the unit sphere (under a millimetre on Earth) for floating-point error in boundary cases.
TOLERANCE = 1e-10
# The three cell coordinates are packed into one long, which sets a minimum cell size of about six metres.
_AXIS_BITS = 21
_MIN_CELL_SIZE = 2.0 ** (2 - _AXIS_BITS)


class Grid:
    """Spatial grid for a given search radius. Its expressions read the columns `x`, `y` and `z`."""

    def __init__(self, km: float):
        self.reach = chord_length(km)
        self.side = max(2 * (self.reach + TOLERANCE), _MIN_CELL_SIZE)

    def _cell(self, shift: float) -> str:
        return " + ".join(
            f"floor({axis} / {self.side}D - {shift}D) * {1 << _AXIS_BITS * axis_index}"
            for axis_index, axis in enumerate(AXES)
        )

    def own_cell(self) -> Column:
        return expr(self._cell(0.0))

    def cells_in_reach(self) -> Column:
        """Return an expression that explodes each row into the eight cells covering its search radius."""
        strides = [1 << _AXIS_BITS * axis_index for axis_index in range(len(AXES))]
        offsets = [
            dx + dy + dz
            for dx in (0, strides[0])
            for dy in (0, strides[1])
            for dz in (0, strides[2])
        ]
        corner = self._cell(0.5)
        return expr(
            f"explode(array({', '.join(f'{corner} + {offset}' for offset in offsets)}))"
        )


def with_unit_vector(
    df: DataFrame, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Filter to rows with valid coordinates and add the unit vector components `x`, `y` and `z`."""
    vector = struct(
        *(value.alias(axis) for axis, value in unit_vector(latitude, longitude).items())
    )
    # Use a generator so Catalyst does not inline the trigonometry into filters inferred from joins.
    return df.filter(has_valid_coordinates(latitude, longitude)).select(
        "*", inline(array(vector))
    )


def radius_join(
    points: DataFrame,
    anchors: DataFrame,
    km: float,
    how: str = "inner",
    *,
    block: Sequence[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Join points to anchors that are strictly closer than `km`, match on the `block` keys and satisfy `condition`.

    Points need `latitude` and `longitude`; anchors need `anchor_latitude` and `anchor_longitude`. Invalid
    coordinates never match. Each anchor is replicated to eight cells, so pass the smaller side as `anchors`.
    Both sides are read directly from a shuffle, which lets adaptive query execution split skewed cells.
    """
    grid = Grid(km)
    cell = when(has_valid_coordinates(), grid.own_cell())
    points = points.withColumns(unit_vector()).withColumn("_cell", cell).drop(*AXES)
    anchor_keys = {name: f"_anchor_{name}" for name in ("_cell", *block)}
    anchors = (
        with_unit_vector(anchors, "anchor_latitude", "anchor_longitude")
        .withColumn("_cell", grid.cells_in_reach())
        .withColumnsRenamed(anchor_keys)
        .drop(*AXES)
    )
    join_condition = expr(
        " AND ".join(
            f"{name} = {anchor_name}" for name, anchor_name in anchor_keys.items()
        )
    )
    if condition is not None:
        join_condition &= condition
    join_condition &= anchor_distance_km() < km
    return points.join(
        guard_exploded_broadcast(anchors, CELLS_PER_SEARCH), join_condition, how
    ).drop("_cell", *anchor_keys.values())


def anchor_distance_km() -> Column:
    """Return the great-circle distance between the point and anchor in a `radius_join` row."""
    return great_circle_km(
        "latitude", "longitude", "anchor_latitude", "anchor_longitude"
    )


def bounding_box_aggregates(axes: Sequence[str] = AXES) -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points: `x_low`, `x_high` and so on."""
    bounds = (("min", "low"), ("max", "high"))
    return [
        expr(f"{function}({axis}) AS {axis}_{suffix}")
        for axis in axes
        for function, suffix in bounds
    ]


def vector_length_sql(component_template: str) -> str:
    """Build SQL for a vector's Euclidean norm from a component template with `{0}` as the axis placeholder."""
    squares = (
        f"({component_template.format(axis)}) * ({component_template.format(axis)})"
        for axis in AXES
    )
    return f"sqrt({' + '.join(squares)})"
