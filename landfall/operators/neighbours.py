"""Exact k-nearest-neighbour search over low-dimensional vectors.

A k-d tree built from a sample partitions the space into regions with similar point counts. Searching a point's
own region gives an upper bound on its neighbour distances, so only regions within that radius are searched.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil

from landfall.operators.joins import skew_safe_join
from landfall.operators.ranking import top_n
from landfall.runtime.scratch import materialize
from landfall.runtime.sizing import repartition_across_cores

REGION_SIZE = 512
SAMPLES_PER_REGION = 16
# Caps the sample, and hence the k-d tree serialized to tasks. Above this limit, tasks subdivide their regions.
MAX_SAMPLE = 1 << 17
# The queries for a region are processed in groups of about this size, regardless of their total count.
VISITORS_PER_GROUP = 20_000
# Maximum number of pairwise distances computed per batch.
_SLAB_CELLS = 1 << 16


@dataclass(frozen=True)
class _Cut:
    axis: int
    threshold: float
    low: "_Cut | int"
    high: "_Cut | int"


def _build_kd_tree(sample: np.ndarray, region: int = 1) -> _Cut | int:
    """Recursively split the sample at the median of its highest-variance axis. Leaves are region ids."""
    if len(sample) <= SAMPLES_PER_REGION:
        return region
    axis, low_idx, high_idx = _split_on_widest_axis(sample)
    left = _build_kd_tree(sample[low_idx], 2 * region)
    right = _build_kd_tree(sample[high_idx], 2 * region + 1)
    return _Cut(axis, float(sample[high_idx[0], axis]), left, right)


def _find_regions_in_radius(
    node: _Cut | int, vectors: np.ndarray, radii: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each region with the subset of `rows` whose search radius may overlap it."""
    if isinstance(node, int):
        yield node, rows
    elif len(rows):
        offset = vectors[rows, node.axis] - node.threshold
        yield from _find_regions_in_radius(
            node.low, vectors, radii, rows[offset < radii[rows]]
        )
        yield from _find_regions_in_radius(
            node.high, vectors, radii, rows[offset >= -radii[rows]]
        )


def _find_nearest(
    queries: np.ndarray, radii: np.ndarray, targets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's `count` nearest targets within its search radius, including ties.

    Returns arrays of query indices, target indices and distances.
    """
    matches = []
    batch_size = max(1, _SLAB_CELLS // len(targets))
    kth = min(count, len(targets)) - 1
    for start in range(0, len(queries), batch_size):
        axes = zip(queries[start : start + batch_size].T, targets.T)
        distances = np.sqrt(
            sum(
                (query_coords[:, None] - target_coords) ** 2
                for query_coords, target_coords in axes
            )
        )
        max_distances = np.minimum(
            np.partition(distances, kth, axis=1)[:, kth],
            radii[start : start + batch_size],
        )
        query_idx, target_idx = np.nonzero(distances <= max_distances[:, None])
        matches.append(
            (start + query_idx, target_idx, distances[query_idx, target_idx])
        )
    return tuple(map(np.concatenate, zip(*matches)))


def _split_on_widest_axis(vectors: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the highest-variance axis and the row indices of the lower and upper halves along it."""
    axis = int(vectors.var(axis=0).argmax())
    return axis, *np.array_split(vectors[:, axis].argsort(), 2)


def _partition_vectors(vectors: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield the row indices of spatial partitions, each with at least `size` vectors unless there is only one."""
    if len(vectors) < 2 * size:
        yield np.arange(len(vectors))
    else:
        yield from (
            half[rows]
            for half in _split_on_widest_axis(vectors)[1:]
            for rows in _partition_vectors(vectors[half], size)
        )


def _find_nearest_partitioned(
    queries: np.ndarray, radii: np.ndarray, targets: np.ndarray, count: int, size: int
) -> list[np.ndarray]:
    """Run `_find_nearest` on partitions of about `size` targets, pruning those outside each query's radius."""
    if not len(queries) or not len(targets):
        return [np.empty(0, int), np.empty(0, int), np.empty(0)]
    if len(targets) < 2 * size:
        return list(_find_nearest(queries, radii, targets, count))
    axis, *halves = _split_on_widest_axis(targets)
    matches = []
    for half in halves:
        target_coords = targets[half, axis]
        query_coords = queries[:, axis]
        in_range = np.flatnonzero(
            np.maximum(
                target_coords.min() - query_coords, query_coords - target_coords.max()
            )
            <= radii
        )
        query_idx, target_idx, distances = _find_nearest_partitioned(
            queries[in_range], radii[in_range], targets[half], count, size
        )
        matches.append((in_range[query_idx], half[target_idx], distances))
    return list(map(np.concatenate, zip(*matches)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .reshape(len(vectors), -1 if len(vectors) else 0)
    )


def nearest_neighbours(
    points: DataFrame,
    k: int,
    region_size: int = REGION_SIZE,
    visitors_per_group: int = VISITORS_PER_GROUP,
) -> DataFrame:
    """Find each point's `k` nearest neighbours by Euclidean distance, excluding the point itself.

    Expects `id` (long) and `vector` (array of doubles). Returns `id`, the 1-based rank `place`,
    `neighbour_id` and `distance`. Ties are broken by the smallest id.
    """
    # Add one for the self-match. No search needs more duplicates of a vector than this limit.
    limit = k + 1
    targets = materialize(
        top_n(points, ["vector"], ["id"], limit).withColumnRenamed("place", "copy")
    )
    fraction = min(
        1.0, SAMPLES_PER_REGION / region_size, MAX_SAMPLE / max(targets.count(), 1)
    )
    kd_tree = _build_kd_tree(
        _to_matrix(
            targets.select("vector").sample(fraction, seed=0).toArrow()["vector"]
        )
    )

    def assign_regions(vectors: pa.Array) -> pa.Array:
        regions = np.zeros(len(vectors), dtype=np.int64)
        all_rows = np.arange(len(vectors))
        for region, rows in _find_regions_in_radius(
            kd_tree, _to_matrix(vectors), np.zeros(len(vectors)), all_rows
        ):
            regions[rows] = region
        return pa.array(regions)

    def route_queries(target_table: pa.Table) -> pa.Table:
        target_vectors = _to_matrix(target_table["vector"])
        radii = np.zeros(len(target_table))
        for part in _partition_vectors(target_vectors, max(region_size, limit)):
            rows, _, distances = _find_nearest(
                target_vectors[part],
                np.full(len(part), np.inf),
                target_vectors[part],
                limit,
            )
            np.maximum.at(
                radii,
                part[rows],
                distances * (1 + 1e-9) if len(part) >= limit else np.inf,
            )
        queries = target_table.append_column("reach", [radii]).filter(
            pc.field("copy") == 1
        )
        queries = queries.select(["id", "vector", "reach"])
        query_vectors = _to_matrix(queries["vector"])
        radii = queries["reach"].to_numpy()
        assignments = _find_regions_in_radius(
            kd_tree, query_vectors, radii, np.arange(len(queries))
        )
        return pa.concat_tables(
            queries.take(rows).append_column("region", [np.full(len(rows), region)])
            for region, rows in assignments
        )

    def search_region(query_table: pa.Table, target_table: pa.Table) -> pa.Table:
        queries = _to_matrix(query_table["vector"])
        radii = query_table["reach"].to_numpy()
        query_idx, target_idx, distances = _find_nearest_partitioned(
            queries, radii, _to_matrix(target_table["vector"]), limit, region_size
        )
        matches = [
            query_table["id"].take(query_idx),
            target_table["id"].take(target_idx),
            distances,
        ]
        return pa.table(matches, ["seeker", "neighbour_id", "distance"])

    def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
        return repartition_across_cores(rows, *keys).groupBy(*keys)

    region_targets = materialize(
        targets.withColumn("region", arrow_udf(assign_regions, "bigint")("vector"))
    )
    query_schema = "id long, vector array<double>, reach double, region long"
    region_queries = materialize(
        repartition_and_group(region_targets, "region").applyInArrow(
            route_queries, query_schema
        )
    )
    # Salt hot regions: split their queries into groups and replicate their targets to each group.
    salt_counts = region_queries.groupBy("region").agg(
        ceil(F.count("*") / visitors_per_group).alias("groups")
    )

    def group_with_salt(rows: DataFrame, salt_sql: str) -> GroupedData:
        salted = skew_safe_join(rows, salt_counts, ["region"]).selectExpr(
            *rows.columns, f"{salt_sql} AS group"
        )
        return repartition_and_group(salted, "region", "group")

    grouped_queries = group_with_salt(region_queries, "pmod(xxhash64(id), groups)")
    cogrouped = grouped_queries.cogroup(
        group_with_salt(region_targets, "explode(sequence(0, groups - 1))")
    )
    candidates = cogrouped.applyInArrow(
        search_region, "seeker long, neighbour_id long, distance double"
    )

    order_by = ["distance", "neighbour_id"]
    query_points = skew_safe_join(
        points,
        targets.filter("copy = 1").selectExpr("vector", "id AS seeker"),
        ["vector"],
    )
    nearest = top_n(candidates, ["seeker"], order_by, limit).drop("place")
    neighbours = skew_safe_join(query_points, nearest, ["seeker"]).filter(
        "id <> neighbour_id"
    )
    return top_n(neighbours, ["id"], order_by, k).select(
        "id", "place", "neighbour_id", "distance"
    )
