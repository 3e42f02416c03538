"""Join scraped prices to cities by substring name matching and compute the cost-of-living index."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from landfall.functions.numbers import plain_number
from landfall.functions.text import file_stem
from landfall.operators.audit import row_counts
from landfall.operators.joins import anti_join, enrich, skew_safe_join
from landfall.operators.names import containment_join, with_ascii_folded
from landfall.operators.order_statistics import exact_median, with_rank
from landfall.operators.ranking import top_n
from landfall.plans.places.cities import load_master_cities
from landfall.runtime.scratch import materialize, materialize_all
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import read_table

CITY_COSTS = Dataset("city_costs", sort_by=("country_3_code", "city_id"))
COUNTRY_COSTS = Dataset("country_costs", "csv", partition_by=("country_code",))
UNMATCHED_PLACES = CITY_COSTS.report("unmatched_places")

# Minimum number of priced items for a city's cost index to be meaningful.
MIN_ITEMS = 10
_PLACE_KEY = ["country_code", "city_name"]


def get_prices_for_level(place_prices: DataFrame, level: str) -> DataFrame:
    """Return prices for `level` ('cities' or 'countries'), with the item's `cost_id` and a numeric `cost`."""
    prices = place_prices.filter(col("file_path").startswith(f"{level}/"))
    return prices.withColumns(
        {"cost_id": file_stem("file_path"), "cost": plain_number("cost")}
    )


def get_distinct_places(place_prices: DataFrame) -> DataFrame:
    """Return distinct scraped city names with `folded_name` and `row_count`, so each is matched only once."""
    return with_ascii_folded(
        row_counts(get_prices_for_level(place_prices, "cities"), *_PLACE_KEY),
        "city_name",
        "folded_name",
    )


def _normalise_city_names(cities: DataFrame) -> DataFrame:
    city_names = cities.selectExpr("country_3_code AS country_code", "city_id", "name")
    return with_ascii_folded(city_names, "name", "folded_city")


def _match_places_to_cities(
    places: DataFrame, normalised_cities: DataFrame
) -> DataFrame:
    return containment_join(
        places, "folded_name", normalised_cities, "folded_city", ["country_code"]
    )


def match_places(places: DataFrame, cities: DataFrame) -> DataFrame:
    """Match each place to every city in its country where either ASCII-folded name contains the other."""
    return _match_places_to_cities(places, _normalise_city_names(cities))


def match_places_once(places: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the match closest in name length for each place, breaking ties by lowest city id."""
    deduplicated_cities = top_n(
        _normalise_city_names(cities), ["country_code", "folded_city"], ["city_id"], 1
    )
    length_gap = expr("abs(length(folded_name) - length(folded_city))")
    candidates = _match_places_to_cities(places, deduplicated_cities).withColumn(
        "length_gap", length_gap
    )
    return top_n(candidates, _PLACE_KEY, ["length_gap", "city_id"], 1)


def join_matched_cities(prices: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per price and matched city, with the city's ASCII-folded name as `city_name`."""
    matched = skew_safe_join(
        prices, matches.select(*_PLACE_KEY, "city_id", "folded_city"), _PLACE_KEY
    ).drop("city_name")
    return matched.withColumnsRenamed(
        {"folded_city": "city_name", "country_code": "country_3_code"}
    )


def get_latest_prices(prices: DataFrame, *place_keys: str) -> DataFrame:
    """Return `row_no` and `cost` from the latest record for each place and item."""
    aggregations = expr("max(row_no) AS row_no"), expr("max_by(cost, row_no) AS cost")
    return prices.groupBy(*place_keys, "cost_id").agg(*aggregations)


def get_latest_city_prices(place_prices: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the latest `cost` for each city and item.

    Prices are deduplicated per place name and item before the join to limit fan-out on hot keys.
    """
    latest_prices = get_latest_prices(
        get_prices_for_level(place_prices, "cities"), *_PLACE_KEY
    )
    # Matching reads both sides twice, so materialise them to scan each source only once.
    latest_prices, cities = materialize_all(
        latest_prices, cities.select("country_3_code", "city_id", "name")
    )
    places = with_ascii_folded(
        latest_prices.select(_PLACE_KEY).distinct(), "city_name", "folded_name"
    )
    matched = join_matched_cities(latest_prices, match_places(places, cities))
    return get_latest_prices(matched, "city_id", "country_3_code").drop("row_no")


def _materialise_names(place_prices: DataFrame, cities: DataFrame) -> list[DataFrame]:
    """Materialise the scraped place names and the city names, since matching reads each twice."""
    return materialize_all(
        get_distinct_places(place_prices),
        cities.select("country_3_code", "city_id", "name"),
    )


def store_city_costs(
    lake: Lake,
    place_prices: DataFrame,
    cities: DataFrame,
    snapshot_date: date,
    best: bool = False,
) -> None:
    """Write the matched prices and a report counting unmatched place names."""
    places, cities = _materialise_names(place_prices, cities)
    matches = materialize((match_places_once if best else match_places)(places, cities))
    costs = join_matched_cities(get_prices_for_level(place_prices, "cities"), matches)
    costs = costs.select(
        "row_no",
        "city_id",
        "city_name",
        "country_3_code",
        "country_name",
        "cost_id",
        "cost",
    )
    report = anti_join(places, matches, _PLACE_KEY).selectExpr(
        "count(*) AS unmatched_places"
    )
    lake.write_all({CITY_COSTS: costs, UNMATCHED_PLACES: report}, snapshot_date)


def city_costs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    best: bool = False,
) -> DataFrame:
    """Add city ids to scraped prices by substring name matching within a country, and write the matches.

    Each price is assigned to every matching city, or only to the closest match if `best` is set.
    """
    lake = Lake(spark, output)
    prices = read_table(spark, source, "place_prices", snapshot_date)
    store_city_costs(
        lake,
        prices,
        load_master_cities(spark, source, snapshot_date),
        snapshot_date,
        best,
    )
    return lake.read(CITY_COSTS, snapshot_date)


def country_costs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write the per-item country price files as one table, partitioned by country."""
    prices = get_prices_for_level(
        read_table(spark, source, "place_prices", snapshot_date), "countries"
    )
    costs = prices.select("row_no", "country_code", "country_name", "cost_id", "cost")
    Lake(spark, output).write(COUNTRY_COSTS, costs, snapshot_date)
    return costs


def report_matches(place_prices: DataFrame, cities: DataFrame) -> DataFrame:
    """Count price rows and exact and substring city matches for each ASCII-folded place name."""
    keys = ["country_code", "folded_name"]
    place_names = (
        get_distinct_places(place_prices)
        .groupBy(*keys)
        .agg(expr("sum(row_count) AS price_rows"))
    )
    city_name_counts = row_counts(
        _normalise_city_names(cities), "country_code", "folded_city"
    )
    place_names, city_name_counts = materialize_all(place_names, city_name_counts)
    match_counts = (
        _match_places_to_cities(place_names, city_name_counts)
        .groupBy(*keys)
        .agg(
            expr("sum(IF(folded_name = folded_city, row_count, 0)) AS exact_matches"),
            expr("sum(row_count) AS loose_matches"),
        )
    )
    status = "CASE loose_matches WHEN 0 THEN 'unmatched' WHEN 1 THEN 'single' ELSE 'ambiguous' END"
    return (
        enrich(place_names, match_counts, keys)
        .fillna(0)
        .withColumn("status", expr(status))
    )


def cost_match_report(spark: SparkSession, source: str) -> DataFrame:
    """Audit how scraped place names match cities, to find unmatched and ambiguous names."""
    return report_matches(
        read_table(spark, source, "place_prices"), load_master_cities(spark, source)
    )


def best_city_match(spark: SparkSession, source: str) -> DataFrame:
    """Select the best city match for each scraped place name, so no price is assigned to multiple cities."""
    places, cities = _materialise_names(
        read_table(spark, source, "place_prices"), load_master_cities(spark, source)
    )
    return match_places_once(places, cities).selectExpr(
        *_PLACE_KEY, "city_id", "name AS matched_name", "length_gap"
    )


def rank_by_cost(city_prices: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Rank cities within each country by the geometric mean of prices relative to item medians (baseline 100)."""
    valid_prices = materialize(city_prices.filter("cost > 0"))
    item_medians = exact_median(valid_prices, ["cost_id"], "cost", "base")
    cost_indexes = materialize(
        skew_safe_join(valid_prices, item_medians, ["cost_id"])
        .groupBy("city_id", "country_3_code")
        .agg(
            expr("int(count(*)) AS item_count"),
            expr("round(100 * exp(avg(ln(cost / base))), 2) AS cost_index"),
        )
        .filter(col("item_count") >= min_items)
    )
    ranked = with_rank(cost_indexes, ["country_3_code"], "cost_index", "country_rank")
    return ranked.selectExpr(*cost_indexes.columns, "int(country_rank) AS country_rank")


def city_cost_index(
    spark: SparkSession, source: str, *, min_items: int = MIN_ITEMS
) -> DataFrame:
    """Rank cities by a cost-of-living index computed from their matched prices."""
    prices = get_latest_city_prices(
        read_table(spark, source, "place_prices"), load_master_cities(spark, source)
    )
    return rank_by_cost(prices, min_items)
