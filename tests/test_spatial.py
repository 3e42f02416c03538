"""Test spatial joins, clustering and nearest-neighbour search against brute-force pairwise references."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from landfall.operators import neighbours
from landfall.operators.clusters import AmountSimilarity, cluster_by_proximity
from landfall.operators.components import connected_components
from landfall.operators.neighbours import nearest_neighbours
from landfall.operators.spatial import radius_join
from landfall.operators.surroundings import nearest_neighbour_join
from tests.helpers import assert_same_rows, plain

POINT_SCHEMA = "id long, latitude double, longitude double"
INVALID_COORDINATES = [(None, 1.0), (1.0, None), (999.0, 0.0), (0.0, 180.5)]


def distance_km(a, b):
    if any(None in p[1:3] or abs(p[1]) > 90 or abs(p[2]) > 180 for p in (a, b)):
        return math.inf
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:3], *b[1:3]))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def generate_points(seed, count, spread_degrees):
    """Generate points near the North Pole, the antimeridian and Madrid, plus duplicate and invalid coordinates."""
    rng = random.Random(seed)
    coordinates = []
    for _ in range(count):
        lat_offset = rng.uniform(-spread_degrees, spread_degrees)
        lon_offset = rng.uniform(-spread_degrees, spread_degrees)
        coordinates.append((90 - abs(lat_offset), rng.uniform(-180, 180)))
        coordinates.append((-17 + lat_offset, (lon_offset + 360) % 360 - 180))
        coordinates.append((40.4 + lat_offset / 2, -3.7 + lon_offset / 2))
    return [
        (point_id, *lat_lon)
        for point_id, lat_lon in enumerate(
            coordinates + coordinates[:20] + INVALID_COORDINATES
        )
    ]


def group_by_label(assignments):
    members = defaultdict(set)
    for member, label in assignments:
        members[label].add(member)
    return sorted(map(sorted, members.values()))


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return [(node, min(members)) for node, members in component_by_node.items()]


@pytest.mark.parametrize(("km", "degrees"), [(20, 0.6), (0.002, 0.00006), (15000, 60)])
def test_radius_join_matches_brute_force(spark, km, degrees):
    points = generate_points(1, 80, degrees)
    anchors = generate_points(2, 15, degrees)
    anchors_df = spark.createDataFrame(
        anchors, "anchor long, anchor_latitude double, anchor_longitude double"
    )
    pairs_df = radius_join(
        spark.createDataFrame(points, POINT_SCHEMA), anchors_df, km
    ).select("id", "anchor")
    expected = [(p[0], a[0]) for p in points for a in anchors if distance_km(p, a) < km]
    assert len(expected) > 100
    assert_same_rows(pairs_df, expected)


@pytest.mark.parametrize(("crowd", "count"), [(1500, True), (1500, False), (100, True)])
def test_nearest_neighbour_join_is_exact_in_dense_and_sparse_cells(spark, crowd, count):
    points = generate_points(3, 60, 0.02)
    targets = generate_points(4, crowd, 0.01)
    input_dfs = spark.createDataFrame(points, POINT_SCHEMA), spark.createDataFrame(
        targets, POINT_SCHEMA
    )
    result_df = nearest_neighbour_join(*input_dfs, "id", 0.5, count=count)
    expected = []
    for point in points:
        matches = sorted(
            (km, target[0])
            for target in targets
            if (km := distance_km(point, target)) < 0.5
        )
        expected.append(
            (
                point[0],
                *(matches[0] if matches else (None, None)),
                *[len(matches)] * count,
            )
        )
    assert_same_rows(
        result_df.select("id", "nearest_km", "nearest_id", *["target_count"] * count),
        expected,
    )


@pytest.mark.parametrize("degrees", [1.0, 2.0])
def test_clusters_match_connected_components_of_proximity_graph(spark, degrees):
    points = generate_points(5, 200, degrees)
    edges = [(a[0], b[0]) for a, b in combinations(points, 2) if distance_km(a, b) < 20]
    clustered_df = cluster_by_proximity(spark.createDataFrame(points, POINT_SCHEMA), 20)
    assert group_by_label(
        plain(clustered_df.select("id", "cluster"))
    ) == group_by_label(reference_connected_components(range(len(points)), edges))


def test_clusters_respect_blocking_keys_and_exact_amount_ratios(spark):
    rng = random.Random(6)
    rents = [
        None,
        *map(
            Decimal, ["0", "400", "404", "411", "420", "420.01", "441", "463.06", "900"]
        ),
    ]
    listings = [
        (*p, rng.choice(["a", "a", "b", None]), rng.choice(rents))
        for p in generate_points(7, 300, 0.0008)
    ]

    def is_match(a, b):
        is_similar = (
            a[3]
            and a[3] == b[3]
            and a[4]
            and b[4]
            and max(a[4], b[4]) <= Decimal("1.05") * min(a[4], b[4])
        )
        return is_similar and distance_km(a, b) < 0.025

    df = spark.createDataFrame(
        listings, f"{POINT_SCHEMA}, kind string, rent decimal(35,20)"
    )
    clustered_df = cluster_by_proximity(
        df, 0.025, block=["kind"], amount=AmountSimilarity("rent", Fraction("1.05"))
    )
    expected = reference_connected_components(
        range(len(listings)),
        [(a[0], b[0]) for a, b in combinations(listings, 2) if is_match(a, b)],
    )
    assert group_by_label(
        plain(clustered_df.select("id", "cluster"))
    ) == group_by_label(expected)


def test_dense_hotspot_is_clustered_without_pairwise_comparison(spark):
    hotspot_df = spark.range(200_000).selectExpr(
        "id", "40 + id % 450 / 1e6 AS latitude", "id DIV 450 / 1e6 AS longitude"
    )
    assert plain(
        cluster_by_proximity(hotspot_df, 0.025)
        .groupBy("cluster")
        .count()
        .select("count")
    ) == [(200_000,)]


@pytest.mark.parametrize(("gap_m", "clusters"), [(24.99, 1), (25.01, 2)])
def test_dense_parallel_lines_merge_only_within_radius(spark, gap_m, clusters):
    degrees_per_metre = 1 / (math.pi * 6371e3 / 180)
    along_expr = f"id DIV 2 * {0.004 * degrees_per_metre}D"
    across_expr = f"id % 2 * {gap_m * degrees_per_metre / math.sqrt(2)}D"
    coordinate_exprs = (
        f"{along_expr} + {across_expr} AS latitude",
        f"{along_expr} - {across_expr} AS longitude",
    )
    points_df = spark.range(20_000).selectExpr("id", *coordinate_exprs)
    assert (
        cluster_by_proximity(points_df, 0.025).select("cluster").distinct().count()
        == clusters
    )


def test_components_merge_across_tasks(spark):
    rng = random.Random(8)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((5000, n) for n in range(2000, 2200)),
    ]
    edges += [(9000, 9000), (7, 8)]
    components_df = connected_components(
        spark.createDataFrame(edges, "source long, target long"), edges_per_merge=100
    )
    assert_same_rows(
        components_df,
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ),
    )


@pytest.mark.parametrize(
    ("size", "sample"), [(1, 1000), (4, 1000), (700, 1000), (700, 20)]
)
def test_nearest_neighbours_are_exact_with_many_regions_and_duplicates(
    spark, monkeypatch, size, sample
):
    monkeypatch.setattr(neighbours, "MAX_SAMPLE", sample)
    rng = random.Random(9)
    vectors = [[rng.gauss(0, 1) for _ in range(5)] for _ in range(size)]
    vectors += [vectors[0]] * (size // 3)
    points_df = spark.createDataFrame(
        list(enumerate(vectors)), "id long, vector array<double>"
    )
    expected = []
    for query_id, vector in enumerate(vectors):
        candidates = sorted(
            (math.dist(vector, other), key)
            for key, other in enumerate(vectors)
            if key != query_id
        )
        expected += [
            (query_id, rank, key, distance)
            for rank, (distance, key) in enumerate(candidates[:5], start=1)
        ]
    assert_same_rows(
        nearest_neighbours(points_df, 5, region_size=40, visitors_per_group=100),
        expected,
    )
