"""Radius search: find the nearest target within a radius of each point, and count the targets in that radius.

In a city centre nearly every point is in range of nearly every target, so a naive distance join is quadratic.
Rows are therefore deduplicated by coordinates, and in dense grid cells both targets and points are aggregated
into tiles. Tile pairs are classified first by their bounding boxes: most are fully inside the radius, and are counted
from their totals, or fully outside it. Each point is compared only with the tiles on its radius boundary, and only
tiles that the boundary intersects are expanded to individual sites. Targets in sparse cells are compared directly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when

from landfall.operators.audit import row_counts
from landfall.operators.joins import anti_join, enrich, skew_safe_join
from landfall.operators.reshape import union_by_name
from landfall.operators.spatial import (
    AXES,
    CELLS_PER_SEARCH,
    TOLERANCE,
    Grid,
    anchor_distance_km,
    bounding_box_aggregates,
    with_unit_vector,
    radius_join,
    vector_length_sql,
)
from landfall.runtime.scratch import Materializer, materialize, workspace
from landfall.runtime.sizing import (
    broadcast_if_small,
    repartition_across_cores,
    guard_exploded_broadcast,
)

# For cells with at most this many sites, the overhead of tiling outweighs the savings.
MAX_SPARSE_CELL_SITES = 128
# A cell with n rows is split into factor * n^(1/3) slices along each axis.
_TARGET_SLICES, _POINT_SLICES = 2.0, 1.2

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_BOUNDING_BOX_COLUMNS = [f"{axis}_{end}" for axis in AXES for end in ("low", "high")]
# Minimum and maximum distances to a target tile's bounding box, from a single point and from a tile of points.
_POINT_TO_BOX_MIN_DISTANCE = vector_length_sql(
    "greatest({0}_low - {0}, {0} - {0}_high, 0)"
)
_POINT_TO_BOX_MAX_DISTANCE = vector_length_sql(
    "greatest({0} - {0}_low, {0}_high - {0})"
)
_BOX_TO_BOX_MIN_DISTANCE = vector_length_sql(
    "greatest({0}_low - own_{0}_high, own_{0}_low - {0}_high, 0)"
)
_BOX_TO_BOX_MAX_DISTANCE = vector_length_sql(
    "greatest(own_{0}_high - {0}_low, {0}_high - own_{0}_low)"
)
_POINT_TO_SITE_DISTANCE = vector_length_sql("{0} - anchor_{0}")


def _aggregate_target_sites(
    targets: DataFrame, target_id: str, grid: Grid
) -> DataFrame:
    """Return one site per distinct target location, with its grid cell, target count (`weight`) and smallest id."""
    sites = targets.groupBy(*_COORDINATE_COLUMNS).agg(
        expr("count(*) AS weight"), F.min(target_id).alias("site_id")
    )
    sites = with_unit_vector(sites).withColumn("cell", grid.own_cell())
    return sites.withColumnsRenamed(
        {name: f"anchor_{name}" for name in _COORDINATE_COLUMNS}
    )


def _tile_id(grid: Grid, slice_factor: float) -> Column:
    coordinates = ", ".join(
        f"floor({axis} / {grid.side}D * ceil({slice_factor} * cbrt(row_count)))"
        for axis in AXES
    )
    return expr(f"xxhash64(cell, {coordinates})")


class _TileIndex:
    """Spatial index of dense-cell sites by `tile` and query points by `patch`, with the candidate `pairs` in range."""

    def __init__(
        self, points: DataFrame, dense_sites: DataFrame, grid: Grid, store: Materializer
    ):
        self.within = f"{grid.reach - TOLERANCE}D"
        self.beyond = f"{grid.reach + TOLERANCE}D"
        self.store = store
        sites = store(
            dense_sites.withColumn(
                "tile", _tile_id(grid, _TARGET_SLICES)
            ).sortWithinPartitions("tile")
        )
        self.sites = sites.drop("cell", "row_count").withColumnsRenamed(
            {axis: f"anchor_{axis}" for axis in AXES}
        )
        tiles = store(
            sites.groupBy("cell", "tile").agg(
                expr("sum(weight) AS tile_weight"), *bounding_box_aggregates()
            )
        )

        points = store(with_unit_vector(points).withColumn("cell", grid.own_cell()))
        points = skew_safe_join(points, row_counts(points, "cell"), ["cell"])
        point_id = monotonically_increasing_id().alias("place")
        self.places = store(
            points.select(
                point_id,
                *_COORDINATE_COLUMNS,
                *AXES,
                _tile_id(grid, _POINT_SLICES).alias("patch"),
            )
        )
        boxes = (
            self.places.groupBy("patch")
            .agg(*bounding_box_aggregates())
            .toDF("patch", *(f"own_{name}" for name in _BOUNDING_BOX_COLUMNS))
        )
        cells = self.places.select(
            "patch", grid.cells_in_reach().alias("cell")
        ).distinct()
        probes = guard_exploded_broadcast(
            repartition_across_cores(cells.join(boxes, "patch"), "patch"),
            CELLS_PER_SEARCH,
        )
        joined = skew_safe_join(probes, broadcast_if_small(tiles), ["cell"])
        distance_bounds = (
            f"{_BOX_TO_BOX_MIN_DISTANCE} AS near",
            f"{_BOX_TO_BOX_MAX_DISTANCE} AS far",
        )
        pairs = joined.selectExpr(
            "patch", "tile", "tile_weight", *distance_bounds
        ).filter(f"near < {self.beyond}")

        # For each patch, keep boundary tiles and tiles that may contain a nearest site. The rest only contribute their weight.
        patch_window = "OVER (PARTITION BY patch)"
        classified = pairs.selectExpr(
            "patch",
            "tile",
            f"far >= {self.within} AS on_rim",
            f"near <= min(far) {patch_window} + {TOLERANCE}D AS is_close",
            f"sum(IF(far < {self.within}, tile_weight, 0)) {patch_window} AS inside",
        )
        self.pairs = store(
            skew_safe_join(
                classified.filter("on_rim OR is_close"), tiles.drop("cell"), ["tile"]
            )
        )

    def _places_with(self, points: DataFrame, pair_filter: str) -> DataFrame:
        pairs = self.pairs.filter(pair_filter).select(
            "patch", "tile", "tile_weight", *_BOUNDING_BOX_COLUMNS
        )
        return repartition_across_cores(points, "patch").join(
            pairs.hint("merge"), "patch"
        )

    def _opened(self, tiles: DataFrame, how: str = "inner") -> DataFrame:
        return tiles.join(broadcast_if_small(self.sites), "tile", how)

    def nearest(self, radius_km: float) -> DataFrame:
        """Return the `site_id` and `km` of each point's nearest site, including ties within the tolerance."""

        def find_sites_within(points: DataFrame, bound: str) -> DataFrame:
            tiles = self._places_with(points, "is_close").filter(
                f"{_POINT_TO_BOX_MIN_DISTANCE} <= {bound}"
            )
            return self._opened(tiles).filter(f"{_POINT_TO_SITE_DISTANCE} <= {bound}")

        min_distance = expr(f"min({_POINT_TO_SITE_DISTANCE}) + {TOLERANCE}D AS bound")
        bounds = self.store(
            find_sites_within(self.places, self.beyond)
            .groupBy("place")
            .agg(min_distance)
        )
        closest = find_sites_within(self.places.join(bounds, "place"), "bound")
        return closest.select(
            *_COORDINATE_COLUMNS, "site_id", anchor_distance_km().alias("km")
        ).filter(col("km") < radius_km)

    def weights(self, radius_km: float) -> DataFrame:
        """Return the total `weight` of the sites within the radius of each point."""
        tiles = self._places_with(self.places, "on_rim").filter(
            f"{_POINT_TO_BOX_MIN_DISTANCE} < {self.beyond}"
        )
        # Null out the join key of tiles fully inside the radius so they are not expanded to individual sites.
        joined = self._opened(
            tiles.withColumn(
                "tile",
                expr(f"IF({_POINT_TO_BOX_MAX_DISTANCE} < {self.within}, NULL, tile)"),
            ),
            "left",
        )
        # Euclidean distance is cheap, so haversine is only evaluated for borderline cases.
        borderline_match = expr(f"{_POINT_TO_SITE_DISTANCE} < {self.beyond}") & (
            anchor_distance_km() < radius_km
        )
        in_range = joined.filter(
            when(
                expr(f"tile IS NULL OR {_POINT_TO_SITE_DISTANCE} < {self.within}"), True
            ).otherwise(borderline_match)
        )
        boundary_weights = in_range.groupBy("place").agg(
            expr("sum(coalesce(weight, tile_weight)) AS on_rim")
        )
        interior_weights = self.pairs.select("patch", "inside").distinct()
        totals = self.places.join(interior_weights, "patch").join(
            boundary_weights, "place", "left"
        )
        return totals.selectExpr(
            *_COORDINATE_COLUMNS, "inside + coalesce(on_rim, 0) AS weight"
        )


def nearest_neighbour_join(
    points: DataFrame,
    targets: DataFrame,
    target_id: str,
    radius_km: float,
    *,
    count: bool = False,
) -> DataFrame:
    """Add `nearest_id` and `nearest_km` for each point's nearest target strictly within `radius_km`.

    Ties are broken by smallest id, and both columns are null if no target is in range. With `count`, also add the number of
    targets in range as `target_count`. Both inputs need `latitude` and `longitude`; invalid coordinates never match.
    """
    grid = Grid(radius_km)
    distinct_points = points.select(*_COORDINATE_COLUMNS).distinct()
    sites = materialize(_aggregate_target_sites(targets, target_id, grid))
    dense_cells = row_counts(sites, "cell").filter(
        col("row_count") > MAX_SPARSE_CELL_SITES
    )
    partial_results = []
    if not dense_cells.isEmpty():
        with workspace(points.sparkSession) as store:
            index = _TileIndex(
                distinct_points,
                skew_safe_join(sites, dense_cells, ["cell"]),
                grid,
                store,
            )
            partial_results = [
                materialize(query(radius_km))
                for query in (
                    [index.nearest, index.weights] if count else [index.nearest]
                )
            ]
        sites = anti_join(sites, dense_cells, ["cell"])
    pairs = radius_join(distinct_points, sites.drop(*AXES), radius_km)
    partial_results.append(
        pairs.select(
            *_COORDINATE_COLUMNS, "site_id", anchor_distance_km().alias("km"), "weight"
        )
    )

    nearest_id_sql = "min_by(site_id, struct(km, site_id)) FILTER (WHERE km IS NOT NULL) AS nearest_id"
    aggregates = map(
        expr, [nearest_id_sql, "min(km) AS nearest_km", "sum(weight) AS target_count"]
    )
    result = enrich(
        points,
        union_by_name(partial_results, ragged=True)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(*aggregates),
        _COORDINATE_COLUMNS,
    )
    return result.fillna({"target_count": 0}) if count else result.drop("target_count")
