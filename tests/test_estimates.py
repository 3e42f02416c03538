"""Test model predictions and approximate aggregates against exact results and held-out rows."""

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from landfall.operators.kmeans import k_means
from landfall.plans.models.categories import (
    HIT_RATE,
    predict_categories,
    suggest_event_categories,
)
from landfall.plans.models.climate import (
    ZONE_CENTROIDS,
    ZONE_SCALING,
    climate_zones,
    similar_climate_cities,
)
from landfall.plans.models.prices import (
    PRICE_ERRORS,
    estimate_missing_prices,
    estimate_prices,
)
from landfall.plans.models.rents import RENT_ERRORS, rent_estimates
from landfall.plans.places.expected_sql import (
    CITY_MASTER_SQL,
    CITY_TAGS_SQL,
    OBSERVED_COSTS_SQL,
)
from landfall.plans.places.weather import (
    CLIMATE_MEASURES,
    approx_air_percentiles,
    approx_reading_coverage,
)
from landfall.plans.sql_fragments import qualify_latest
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.lake import Lake
from tests.helpers import MONDAY, assert_same_rows, connect_duckdb, plain, write_source


def load_standardized_climates(source):
    from_clause = f"FROM ({CITY_TAGS_SQL}) {qualify_latest('city_id', 'timezone')}"
    table = (
        connect_duckdb(source)
        .sql(f"SELECT city_id, {', '.join(CLIMATE_MEASURES)} {from_clause} ORDER BY 1")
        .df()
        .dropna()
    )
    values = table[list(CLIMATE_MEASURES)].to_numpy(float)
    return table["city_id"].tolist(), (values - values.mean(0)) / np.where(
        values.std(0), values.std(0), 1
    )


def pairwise_distances(points, other_points):
    return np.linalg.norm(points[:, None] - other_points, axis=2)


def k_means_cost(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 8, replace=False)
    ]
    for _ in range(50):
        clusters = pairwise_distances(points, centroids).argmin(1)
        centroids = np.array(
            [points[clusters == cluster].mean(0) for cluster in set(clusters)]
        )
    return (pairwise_distances(points, centroids).min(1) ** 2).sum()


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_similar_cities_match_exact_nearest_neighbours(spark, sources, tables):
    city_ids, points = load_standardized_climates(sources[tables])
    distances = pairwise_distances(points, points)
    rows = similar_climate_cities(spark, sources[tables]).collect()
    assert (
        len({(row.city_id, row.similar_city_id) for row in rows})
        == len(rows)
        == 5 * len(city_ids)
    )
    for city_id, rank, similar_city_id, distance in rows:
        city_distances = distances[city_ids.index(city_id)]
        assert city_id != similar_city_id
        assert distance == pytest.approx(
            city_distances[city_ids.index(similar_city_id)]
        )
        assert distance == pytest.approx(np.sort(city_distances)[rank])


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_climate_zone_inertia_is_close_to_k_means_with_restarts(
    spark, sources, output, tables
):
    city_ids, points = load_standardized_climates(sources[tables])
    rows = sorted(climate_zones(spark, sources[tables], output).collect())
    zones = np.array([row.zone for row in rows])
    assert [row.city_id for row in rows] == city_ids and set(zones) == set(range(8))

    centroids = np.array([points[zones == zone].mean(0) for zone in range(8)])
    assigned_distances = np.linalg.norm(points - centroids[zones], axis=1)
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (
        np.mean(
            assigned_distances <= pairwise_distances(points, centroids).min(1) + 1e-9
        )
        >= 0.98
    )
    assert (assigned_distances**2).sum() <= 1.25 * min(
        k_means_cost(points, seed) for seed in range(10)
    )

    lake = Lake(spark, output)
    assert np.allclose(
        [
            row.centre
            for row in sorted(lake.read(ZONE_CENTROIDS, SNAPSHOT_DATE).collect())
        ],
        centroids,
    )
    assert lake.read(ZONE_SCALING, SNAPSHOT_DATE).count() == len(CLIMATE_MEASURES)


def test_k_means_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points_df = spark.createDataFrame(
        [(key, [float(key % 3)]) for key in range(20)], "id long, vector array<double>"
    )
    assert_same_rows(
        k_means(points_df, 8).select("vector", "cluster").distinct().select("cluster"),
        [(0,), (1,), (2,)],
    )


def test_k_means_converges_on_large_skewed_input(spark):
    rng = np.random.default_rng(3)
    points = np.vstack(
        [
            rng.normal(size=(3000, 2)) + rng.integers(0, 3, (3000, 2)) * 5,
            np.ones((1500, 2)),
        ]
    )
    points_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id long, vector array<double>"
    )
    clusters = np.array(
        [row.cluster for row in sorted(k_means(points_df, 8).collect())]
    )
    distances = pairwise_distances(
        points, np.array([points[clusters == cluster].mean(0) for cluster in range(8)])
    )
    assert np.mean(distances.argmin(1) == clusters) >= 0.99
    assert (distances.min(1) ** 2).sum() <= 1.25 * min(
        k_means_cost(points, seed) for seed in range(10)
    )


def test_rent_estimates_halve_median_baseline_error(spark, sources, output):
    rows = rent_estimates(spark, sources["sample"], output).collect()
    assert len({row.id for row in rows}) == len(rows) and all(
        0 < row.estimate_cents < math.inf for row in rows
    )
    labelled = [row for row in rows if row.price_cents]
    median = statistics.median(row.price_cents for row in labelled)
    model_error = statistics.mean(
        abs(row.estimate_cents - row.price_cents) for row in labelled
    )
    baseline_error = statistics.fmean(abs(median - row.price_cents) for row in labelled)
    assert len(labelled) >= 300 and model_error <= baseline_error / 2
    report_df = Lake(spark, output).read(RENT_ERRORS, SNAPSHOT_DATE)
    assert_same_rows(report_df, [(len(labelled), model_error, baseline_error)])


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        ([0, None], [None, None]),
        ([500, None], [None, 500.0]),
        ([500, 900], [900.0, 500.0]),
    ],
)
def test_rent_estimates_have_no_target_leakage(spark, tmp_path, prices, expected):
    listings = [
        {
            "feed_date": MONDAY,
            "id": key,
            "costs": {"price": p, "currency": "EUR"},
            "location": {"country_code": "ES"},
        }
        for key, p in enumerate(prices)
    ]
    estimates_df = rent_estimates(
        spark, write_source(tmp_path, nested_listings=listings)
    )
    assert_same_rows(estimates_df.select("id", "estimate_cents"), enumerate(expected))


def test_rent_estimates_preserve_city_effects_at_high_cardinality(spark, tmp_path):
    listings = [
        {
            "feed_date": MONDAY,
            "id": key,
            "costs": {"price": 40_000 if key % 2 else 160_000, "currency": "EUR"},
            "location": {"country_code": "ES", "city": str(key % 2000)},
        }
        for key in range(24_000)
    ]
    estimates_df = rent_estimates(
        spark, write_source(tmp_path, nested_listings=listings)
    )
    assert (
        estimates_df.filter("abs(ln(estimate_cents / price_cents)) > 0.5").count() == 0
    )


def test_category_suggestions_meet_minimum_hit_rate(spark, sources, output):
    rows = suggest_event_categories(spark, sources["sample"], output).collect()
    events = connect_duckdb(sources["sample"]).sql(
        "SELECT DISTINCT event_id FROM ticketed_events WHERE event_id IS NOT NULL"
    )
    assert_same_rows([(row.event_id,) for row in rows], events.fetchall())
    assert {row.suggested_category for row in rows} <= {
        name for row in rows for name in row.known_categories
    }
    hits = [
        row.suggested_category in row.known_categories
        for row in rows
        if row.known_categories
    ]
    assert statistics.mean(hits) >= 0.8
    assert_same_rows(
        Lake(spark, output).read(HIT_RATE, SNAPSHOT_DATE),
        [(len(hits), statistics.fmean(hits))],
    )


def test_category_suggestions_have_no_target_leakage(spark):
    def get_suggestions(*events):
        events_df = spark.createDataFrame(
            events, "event_id long, known_categories array<string>, text string"
        )
        return [
            row.suggested_category
            for row in sorted(predict_categories(events_df).collect())
        ]

    music = (1, ["Music"], "Violín")
    food = (2, ["Food"], "queso")
    blank = (3, [], "")
    assert get_suggestions(music, blank) == [None, "Music"]
    assert get_suggestions(music, food, (3, [], "¡Queso!")) == ["Food", "Music", "Food"]


def test_price_estimates_impute_all_missing_values_and_beat_median_baseline(
    spark, sources, output
):
    rows = estimate_missing_prices(spark, sources["sample"], output).collect()
    observed_sql = f"SELECT city_id, cost_id, cost FROM ({OBSERVED_COSTS_SQL}) QUALIFY count(*) OVER (PARTITION BY city_id) >= 10"
    observed = connect_duckdb(sources["sample"]).sql(observed_sql).fetchall()
    assert_same_rows([row[:3] for row in rows if row.observed_cost], observed)
    costs_by_item = defaultdict(list)
    for _, item, cost in observed:
        costs_by_item[item].append(cost)
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == len(costs_by_item) * len({row[0] for row in observed})
    )
    assert all(0 < row.estimated_cost < math.inf for row in rows)

    model_error = statistics.mean(
        abs(math.log(r.estimated_cost / r.observed_cost))
        for r in rows
        if r.observed_cost
    )
    medians = {item: statistics.median(costs) for item, costs in costs_by_item.items()}
    assert model_error <= 0.6 * statistics.mean(
        abs(math.log(medians[item] / cost)) for _, item, cost in observed
    )
    assert Lake(spark, output).read(
        PRICE_ERRORS, SNAPSHOT_DATE
    ).first().model_log_error == pytest.approx(model_error)


def test_price_estimates_have_no_target_leakage(spark):
    def get_estimates(first_cost):
        rows = [
            (1, "a", first_cost),
            (1, "b", 8.0),
            (1, "only", 1.0),
            (2, "a", 1.0),
            (2, "b", 4.0),
        ]
        costs_df = spark.createDataFrame(
            rows, "city_id long, cost_id string, cost double"
        )
        return {
            row[:2]: row[3] for row in plain(estimate_prices(costs_df, min_items=2))
        }

    with_low_cost = get_estimates(2.0)
    with_high_cost = get_estimates(900.0)
    assert with_low_cost[1, "a"] == with_high_cost[1, "a"] == pytest.approx(2.0)
    assert with_low_cost[1, "only"] is None and with_low_cost[
        2, "only"
    ] == pytest.approx(0.5)


@pytest.mark.parametrize("job", [approx_air_percentiles])
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_air_percentile_rank_error_is_within_half_a_percent(
    results, sources, job, tables
):
    groups = connect_duckdb(sources[tables]).sql(
        f"""SELECT country_3_code, month(reading_time), list(european_aqi)
            FROM hourly_readings JOIN ({CITY_MASTER_SQL}) USING (city_id)
            WHERE series = 'air_quality' AND european_aqi IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    )
    for row, (*key, values) in zip(
        sorted(results[job, tables].result()[1]), groups.fetchall(), strict=True
    ):
        assert row[:3] == (*key, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)


@pytest.mark.parametrize("job", [approx_reading_coverage])
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_coverage_estimates_are_within_five_percent(results, sources, job, tables):
    exact_counts = connect_duckdb(sources[tables]).sql(
        """SELECT series, coalesce(period, 'all'), count(*), count(DISTINCT city_id),
                  count(DISTINCT (city_id, reading_time))
           FROM (SELECT *, strftime(reading_time, '%Y-%m') AS period FROM hourly_readings)
           GROUP BY series, ROLLUP (period) ORDER BY 1, 2"""
    )
    for row, expected in zip(
        sorted(results[job, tables].result()[1]), exact_counts.fetchall(), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("job", [rent_estimates, suggest_event_categories])
@pytest.mark.parametrize("tables", ["odd"])
def test_edge_case_rows_get_predictions(results, job, tables):
    _, rows = results[job, tables].result()
    assert rows and all(row[-1] for row in rows)


@pytest.mark.parametrize("job", [estimate_missing_prices])
@pytest.mark.parametrize("tables", ["odd"])
def test_price_is_estimated_iff_item_is_observed_in_another_city(results, job, tables):
    _, rows = results[job, tables].result()
    cities_by_item = defaultdict(set)
    for row in rows:
        if row.observed_cost:
            cities_by_item[row.cost_id].add(row.city_id)
    assert rows and all(
        bool(row.estimated_cost) == bool(cities_by_item[row.cost_id] - {row.city_id})
        for row in rows
    )


@pytest.mark.parametrize(
    "job",
    [
        similar_climate_cities,
        climate_zones,
        rent_estimates,
        suggest_event_categories,
        estimate_missing_prices,
    ],
)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_no_rows(results, job, tables):
    assert results[job, tables].result()[1] == []
