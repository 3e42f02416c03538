"""Impute missing city prices as the item's baseline cost multiplied by the city's price level.

Both factors are means in log space. Subtracting an observation's own term from the sums gives the exact
leave-one-out model. The terms are fixed-point integers, so floating-point error cannot leak the held-out value.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, inline, struct

from landfall.operators.joins import skew_safe_join
from landfall.operators.reshape import union_by_name
from landfall.plans.places.cities import load_master_cities
from landfall.plans.places.costs import MIN_ITEMS, get_latest_city_prices
from landfall.runtime.scratch import materialize
from landfall.runtime.sizing import repartition_across_cores
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import read_table

PRICE_ERRORS = Dataset("models/price_estimates").report("errors")

_LOG_FIXED_POINT_SCALE = 1_000_000
# Approximate number of items per batch sent to the tasks in the city-item cross join.
_ITEMS_PER_LIST = 10_000


def _cross_join_items(cities: DataFrame, items: DataFrame) -> DataFrame:
    """Cross join cities with items by exploding item arrays on each city row, avoiding a shuffle by item."""
    num_batches = max(1, math.ceil(items.count() / _ITEMS_PER_LIST))
    batches = (
        items.filter(f"pmod(hash(cost_id), {num_batches}) = {index}")
        for index in range(num_batches)
    )
    item_arrays = (batch.agg(collect_list(struct("*"))).scalar() for batch in batches)
    return union_by_name(
        cities.withColumn("items", array).select("city_id", inline("items"))
        for array in item_arrays
    )


def estimate_prices(observed: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Return `observed_cost` and `estimated_cost` for every item in each city with at least `min_items` prices."""
    # A city has at most one row per item, so the number of items bounds the window partition size.
    window_sql = "OVER (PARTITION BY city_id)"
    prices = materialize(
        observed.selectExpr(
            "city_id", "cost_id", "cost", f"count(*) {window_sql} AS items"
        )
        .filter(col("items") >= min_items)
        .withColumn(
            "log_cost", expr(f"bigint(rint(ln(cost) * {_LOG_FIXED_POINT_SCALE}))")
        )
    )
    item_stats = prices.groupBy("cost_id").agg(
        expr("sum(log_cost) AS total"), expr("count(*) AS cities")
    )
    city_items = _cross_join_items(
        repartition_across_cores(prices.select("city_id"), "city_id").distinct(),
        materialize(item_stats),
    )
    city_items = city_items.join(prices, ["city_id", "cost_id"], "left")

    item_baseline_sql = (
        "try_divide(total - coalesce(log_cost, 0), cities - nvl2(log_cost, 1, 0))"
    )
    price_level_sql = f"try_divide(sum(excess) {window_sql} - coalesce(excess, 0), count(excess) {window_sql} - nvl2(excess, 1, 0))"
    return (
        city_items.withColumn("elsewhere", expr(item_baseline_sql))
        .withColumn("excess", expr("bigint(rint(log_cost - elsewhere))"))
        .selectExpr(
            "city_id",
            "cost_id",
            "cost AS observed_cost",
            f"exp((elsewhere + coalesce({price_level_sql}, 0)) / {_LOG_FIXED_POINT_SCALE}) AS estimated_cost",
        )
    )


def evaluate_price_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute log error on observed prices for the model and a per-item median baseline."""
    observed = estimates.filter("observed_cost IS NOT NULL")
    medians = observed.groupBy("cost_id").agg(
        expr("percentile_approx(observed_cost, 0.5) AS median_cost")
    )
    return skew_safe_join(observed, medians, ["cost_id"]).selectExpr(
        "count(*) AS observed_cells",
        "avg(abs(ln(estimated_cost / observed_cost))) AS model_log_error",
        "avg(abs(ln(median_cost / observed_cost))) AS median_guess_log_error",
    )


def estimate_missing_prices(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Impute each city's missing prices from its observed prices and those of other cities."""
    prices = get_latest_city_prices(
        read_table(spark, source, "place_prices"), load_master_cities(spark, source)
    )
    estimates = materialize(estimate_prices(prices.filter("cost > 0")))
    Lake(spark, output).write(
        PRICE_ERRORS, evaluate_price_estimates(estimates), snapshot_date
    )
    return estimates
