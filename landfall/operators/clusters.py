"""Grid-based single-linkage clustering that avoids enumerating all pairs of neighbouring points.

Space is divided into grid cells small enough that all points in a cell are neighbours and form a clique.
Only links between adjacent cliques remain to be found, and one link per pair is enough. A million
co-located points therefore become a single graph node instead of half a trillion edges.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, when

from landfall.functions.columns import join_quoted_names
from landfall.functions.geo import (
    chord_length,
    great_circle_km,
    unit_vector,
    has_valid_coordinates,
)
from landfall.operators.components import connected_components
from landfall.operators.joins import anti_join, enrich, keep_allowed, skew_safe_join
from landfall.operators.reshape import union_by_name
from landfall.operators.spatial import (
    AXES,
    TOLERANCE,
    bounding_box_aggregates,
    vector_length_sql,
)
from landfall.runtime.scratch import materialize
from landfall.runtime.sizing import broadcast_if_small, spread, guard_exploded_broadcast

# Linked points are at most this many cells apart along any axis.
_SEARCH_RADIUS_CELLS = 2
# Cells per axis in a district, the coarser grid bucket used as the join key for neighbouring cliques.
_DISTRICT_CELLS = 5
# Two cells are compared site by site if either has at most this many sites, and are subdivided otherwise.
_SMALL_CELL_SITES = 16
_SPLITS_PER_LEVEL = 4
# At this level the cell size is close to the tolerance, so further subdivision would not separate any sites.
_MAX_LEVEL = 12
_EDGE_COLUMNS = ["source", "target"]


@dataclass(frozen=True)
class AmountSimilarity:
    """Two positive amounts are similar if the higher is at most `ratio` times the lower."""

    column: str
    ratio: Fraction

    def at_most(self, high: str, low: str) -> str:
        """Return SQL for `high <= ratio * low` that is exact for decimals."""
        return f"{high} * {self.ratio.denominator} <= {low} * {self.ratio.numerator}"

    def holds(self, amount: str, other: str) -> str:
        return f"{self.at_most(amount, other)} AND {self.at_most(other, amount)}"

    def log_scale(self, unit: float) -> str:
        """Return SQL for the log-scaled amount, where a step of 1 is a factor of `ratio ** unit`."""
        return f"ln({self.column}) / {math.log(self.ratio) * unit}D"


_ANY_AMOUNT = AmountSimilarity("1", Fraction(2))


@dataclass(frozen=True)
class _LinkRule:
    km: float
    amount: AmountSimilarity

    def links(self, left: str, right: str) -> Column:
        coords = [
            f"{site}.{coordinate}"
            for site in (left, right)
            for coordinate in ("latitude", "longitude")
        ]
        return expr(self.amount.holds(f"{left}.amount", f"{right}.amount")) & (
            great_circle_km(*coords) < self.km
        )

    def may_link_boxes(self) -> str:
        """Return a SQL predicate for whether the bounding boxes of cells `a` and `b` are close enough to link."""
        distance = vector_length_sql(
            "greatest(a.{0}_low - b.{0}_high, b.{0}_low - a.{0}_high, 0)"
        )
        in_range = [
            self.amount.at_most(f"{left}.amount_low", f"{right}.amount_high")
            for left, right in ("ab", "ba")
        ]
        return " AND ".join(
            [f"{distance} < {chord_length(self.km) + TOLERANCE}D", *in_range]
        )


def cluster_by_proximity(
    points: DataFrame,
    radius_km: float,
    *,
    block: Sequence[str] = (),
    amount: AmountSimilarity | None = None,
) -> DataFrame:
    """Add a `cluster` ID shared by all transitively linked points.

    Two points are linked if they are strictly closer than `radius_km`, have equal non-null `block` columns and,
    if specified, a similar `amount`. A point with no links or with invalid coordinates is a singleton cluster.
    """
    rule = _LinkRule(radius_km, amount or _ANY_AMOUNT)
    cell_size = (chord_length(radius_km) - TOLERANCE) / math.sqrt(len(AXES))
    position = [f"{axis} / {cell_size}D" for axis in AXES] + (
        [amount.log_scale(unit=0.999)] if amount else []
    )
    site_sql = f"""struct(struct({join_quoted_names(block) or 0}) AS block, array({", ".join(position)}) AS position,
                      latitude, longitude, x, y, z, {rule.amount.column} AS amount)"""
    is_eligible = " AND ".join(
        [f"{rule.amount.column} > 0", *(f"{name} IS NOT NULL" for name in block)]
    )
    # Materialize to keep the generated IDs stable, as a recomputed partition could assign different ones.
    indexed = materialize(
        points.withColumns(unit_vector())
        .withColumn(
            "_site", when(has_valid_coordinates() & expr(is_eligible), expr(site_sql))
        )
        .selectExpr(
            *points.columns, "_site", "monotonically_increasing_id() AS _number"
        )
    )

    sites = (
        indexed.filter("_site IS NOT NULL")
        .groupBy("_site")
        .agg(expr("min(_number) AS node"))
    )
    cliques = materialize(_aggregate_cells(sites, level=0))
    components = connected_components(
        union_by_name(
            _find_edges(_find_adjacent_cliques(cliques, len(position)), sites, rule)
        )
    )
    labels = enrich(cliques.select("_cell", "node"), components, ["node"])
    labelled = enrich(indexed.withColumn("_cell", _cell_at(0)), labels, ["_cell"])
    return labelled.selectExpr(
        *points.columns, "coalesce(component, node, _number) AS cluster"
    )


def _cell_at(level: int, site_column: str = "_site") -> Column:
    """Return a site's grid cell. Level 0 cells are the cliques, and each level subdivides the previous one."""
    corner_sql = f"transform({site_column}.position, along -> floor(along * {_SPLITS_PER_LEVEL**level}))"
    return expr(f"struct({site_column}.block, {corner_sql} AS corner)")


def _aggregate_cells(sites: DataFrame, level: int) -> DataFrame:
    """Return each non-empty cell with its site count, bounding box and a representative site (`witness`)."""
    return (
        sites.select("*", "_site.*")
        .groupBy(_cell_at(level).alias("_cell"))
        .agg(
            expr("min(node) AS node"),
            expr("count(*) AS sites"),
            expr("min(_site) AS witness"),
            *bounding_box_aggregates([*AXES, "amount"]),
        )
    )


def _find_adjacent_cliques(cliques: DataFrame, dimensions: int) -> DataFrame:
    """Return pairs of nearby cliques `a` and `b`. The grid bounds the pair count regardless of point density."""
    coords, bucket_keys = (
        [f"{name}_{axis}" for axis in range(dimensions)]
        for name in ("step", "district")
    )
    cliques = cliques.selectExpr(
        "*",
        "_cell.block",
        *(f"_cell.corner[{i}] AS {coord}" for i, coord in enumerate(coords)),
    )

    def bucket_sql(coord: str, offset: int) -> str:
        return f"floor(({coord} + {offset}) / {_DISTRICT_CELLS})"

    bucket_exprs = (
        f"{bucket_sql(coord, 0)} AS {name}" for coord, name in zip(coords, bucket_keys)
    )
    sources = broadcast_if_small(
        cliques.selectExpr("*", "node AS source", *bucket_exprs)
    )
    targets = spread(cliques).selectExpr("*", "node AS target")
    for coord, name in zip(coords, bucket_keys):
        bucket_range = f"sequence({bucket_sql(coord, -_SEARCH_RADIUS_CELLS)}, {bucket_sql(coord, _SEARCH_RADIUS_CELLS)})"
        targets = targets.withColumn(name, explode(expr(bucket_range)))
    pairs = sources.alias("a").join(
        guard_exploded_broadcast(targets, 2**dimensions).alias("b"),
        [*bucket_keys, "block"],
    )
    return pairs.filter(
        " AND ".join(
            [
                "source < target",
                *(f"abs(a.{c} - b.{c}) <= {_SEARCH_RADIUS_CELLS}" for c in coords),
            ]
        )
    )


def _find_edges(
    pairs: DataFrame, sites: DataFrame, rule: _LinkRule
) -> Iterator[DataFrame]:
    """Yield edge DataFrames that together cover every linked pair of cliques in `pairs`.

    Bounding boxes prune most pairs, and representative sites confirm most others. Remaining pairs with a
    small cell are compared site by site. Pairs of dense cells are subdivided and evaluated the same way at
    the next level, so only sites near the facing cell boundaries are ever compared.
    """
    unresolved_cell_exprs = [
        f"IF(proven, NULL, {side}._cell) AS cell_{side}" for side in "ab"
    ]
    for level in range(_MAX_LEVEL + 1):
        candidates = materialize(
            pairs.filter(rule.may_link_boxes())
            .withColumn("proven", rule.links("a.witness", "b.witness"))
            .filter("proven OR a.sites + b.sites > 2")
            .selectExpr(
                *_EDGE_COLUMNS,
                "proven",
                "least(a.sites, b.sites) AS sites",
                *unresolved_cell_exprs,
            )
        )
        confirmed, unresolved = candidates.filter("proven").select(
            *_EDGE_COLUMNS
        ), candidates.filter("NOT proven")
        yield confirmed
        if level:
            unresolved = anti_join(unresolved, confirmed, _EDGE_COLUMNS)

        is_small = expr(f"sites <= {_SMALL_CELL_SITES} OR {level == _MAX_LEVEL}")
        is_small_values = {
            row[0] for row in unresolved.select(is_small).distinct().collect()
        }
        if True in is_small_values:
            site_pairs = _join_cell_contents(
                unresolved.filter(is_small),
                sites.select("_site", _cell_at(level).alias("home")),
            )
            yield site_pairs.filter(rule.links("a._site", "b._site")).select(
                *_EDGE_COLUMNS
            ).distinct()
        if False not in is_small_values:
            return

        dense_pairs = unresolved.filter(~is_small)
        dense_cells = dense_pairs.selectExpr("explode(array(cell_a, cell_b)) AS home")
        sites = materialize(
            keep_allowed(
                sites.withColumn("home", _cell_at(level)), dense_cells, ["home"]
            ).drop("home")
        )
        pairs = _join_cell_contents(
            dense_pairs,
            _aggregate_cells(sites, level + 1).withColumn(
                "home", _cell_at(level, "witness")
            ),
        )


def _join_cell_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Join both cells of each pair to `contents` on its `home` column, aliasing the two sides as `a` and `b`."""
    pairs = pairs.select(*_EDGE_COLUMNS, "cell_a", "cell_b")
    for side in "ab":
        join_key = f"cell_{side}"
        pairs = skew_safe_join(
            pairs, contents.withColumnRenamed("home", join_key).alias(side), [join_key]
        )
    return pairs
