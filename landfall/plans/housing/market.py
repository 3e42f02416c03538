"""Rental market analytics: rent statistics, price history and availability."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    lit,
    size,
    struct,
    transform,
)

from landfall.functions.dates import iso_date
from landfall.operators.order_statistics import exact_median
from landfall.operators.ranking import get_latest_records
from landfall.plans.housing.documents import get_latest_listings, listing_documents
from landfall.runtime.scratch import materialize
from landfall.sources.tables import resolve_feed_dates, read_table


def build_rent_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per listing, merging consecutive feed dates with the same price and currency."""
    feed_dates = array(*map(lit, resolve_feed_dates(None, feed))).cast("array<date>")
    daily_rents = get_latest_records(feed, ["id", "feed_date"], ["row_no"]).select(
        "id",
        "feed_date",
        array_position(feed_dates, col("feed_date")).alias("day_no"),
        expr("struct(costs.price, costs.currency) AS rent"),
    )
    # After deduplication, each window partition has at most one row per feed date, which bounds its size.
    window_sql = "OVER (PARTITION BY id ORDER BY day_no)"
    flagged = daily_rents.selectExpr(
        "*",
        f"NOT (lag(day_no) {window_sql} <=> day_no - 1 AND lag(rent) {window_sql} <=> rent) AS starts",
        f"lag(rent) {window_sql} AS earlier",
    )
    price_change_sql = "IF(starts AND earlier.currency <=> rent.currency, rent.price - earlier.price, NULL)"
    return (
        flagged.selectExpr("*", f"count_if(starts) {window_sql} AS period")
        .groupBy("id", "period", expr("rent.price AS price_cents"), "rent.currency")
        .agg(
            expr("min(feed_date) AS valid_from"),
            expr("max(feed_date) AS valid_to"),
            expr(f"max({price_change_sql}) AS change_cents"),
            (F.max("day_no") == size(feed_dates)).alias("is_current"),
        )
        .select(
            "id",
            "valid_from",
            "valid_to",
            "price_cents",
            "currency",
            "change_cents",
            "is_current",
        )
    )


def listing_price_history(spark: SparkSession, source: str) -> DataFrame:
    """Collapse the daily snapshots of the nested feed into periods of unchanged rent per listing."""
    return build_rent_history(read_table(spark, source, "nested_listings"))


def summarise_rents(listings: DataFrame) -> DataFrame:
    """Compute the listing count, rent range, exact median and furnished share per city, currency and kind.

    Includes a total row across all kinds for each city and currency.
    """
    keys = ["city_id", "currency", "kind_label", "is_total"]
    rollup_sql = "stack(2, coalesce(kind_label, 'unknown'), false, 'all', true) AS (kind_label, is_total)"
    rents = materialize(
        listings.dropna(subset=["currency", "rent"]).select(
            *keys[:3], "rent", "is_furnished"
        )
    ).selectExpr("city_id", "currency", rollup_sql, "rent", "is_furnished")
    summary = rents.groupBy(*keys).agg(
        expr("count(*) AS listing_count"),
        expr("double(min(rent)) AS min_rent"),
        expr("double(max(rent)) AS max_rent"),
        expr("avg(int(is_furnished)) AS furnished_share"),
    )
    summary = summary.join(exact_median(rents, keys, "rent", "median_rent"), keys)
    return summary.select(
        *keys, "listing_count", "min_rent", "median_rent", "max_rent", "furnished_share"
    )


def city_rent_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise asking rents per displayed city and housing kind across both feeds, with city totals."""
    return summarise_rents(get_latest_listings(listing_documents(spark, source)))


def compute_monthly_availability(documents: DataFrame, months: int) -> DataFrame:
    """Count listings available on at least one day of each month, starting with the latest feed date's month."""

    def parse_period(period: Column) -> Column:
        # A missing end date means open-ended. An unparseable one becomes null, so the period matches no month.
        end_date = iso_date(coalesce(period["date_to"], lit("9999-12-31")))
        return struct(
            iso_date(period["date_from"]).alias("first"), end_date.alias("last")
        )

    first_month = documents.selectExpr("trunc(max(feed_date), 'month')").scalar()
    listings = get_latest_listings(documents).select(
        "city_id",
        "partner",
        transform("availability", parse_period).alias("periods"),
        first_month.alias("start"),
    )
    month_starts_sql = (
        f"transform(sequence(0, {int(months) - 1}), n -> add_months(start, n))"
    )
    overlaps_month_sql = "p.first <= p.last AND p.first <= last_day(month_start) AND p.last >= month_start"
    return (
        listings.withColumn("month_start", explode(expr(month_starts_sql)))
        .groupBy("city_id", "partner", "month_start")
        .agg(
            expr(
                f"count_if(exists(periods, p -> {overlaps_month_sql})) AS available_count"
            )
        )
    )


def listing_availability_by_month(
    spark: SparkSession, source: str, *, months: int = 12
) -> DataFrame:
    """Count available listings per city and partner for each of the coming months."""
    return compute_monthly_availability(listing_documents(spark, source), months)
