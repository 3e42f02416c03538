"""Select the top-N or latest records per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from landfall.functions.columns import join_quoted_names


def _with_window_rank(
    df: DataFrame,
    rank_function: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    window = f"PARTITION BY {join_quoted_names(keys)} ORDER BY {', '.join(order_by)}"
    return df.withColumn(output_col, expr(f"{rank_function}() OVER ({window})"))


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by the SQL sort expressions `order_by`, with a 1-based rank in `place`.

    Spark applies window group limits (up to 1000 by default) in each map task before the shuffle, so
    even a hot key with a third of all rows sends only `n` rows per task to its reducer.
    """
    return _with_window_rank(df, "row_number", keys, order_by, "place").filter(
        f"place <= {int(n)}"
    )


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the latest record per key, ordered by the SQL expressions `order_by` descending with nulls last.

    Like `top_n`, this reduces hot keys before the shuffle. Unlike `max_by` on a struct, it lets Spark
    prune unused columns.
    """
    rank_function = "rank" if keep_ties else "row_number"
    ranked = _with_window_rank(
        df,
        rank_function,
        keys,
        [f"{expression} DESC" for expression in order_by],
        "_recency",
    )
    return ranked.filter("_recency = 1").drop("_recency")


def get_latest_records_as_of(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], cutoff: object
) -> DataFrame:
    """Return the latest record per key among rows whose first `order_by` column is non-null and at most `cutoff`."""
    return get_latest_records(df.filter(col(order_by[0]) <= cutoff), keys, order_by)


def get_latest_feed_entries(feed: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently delivered row per key in a daily feed, dropping rows with a null key."""
    return get_latest_records(feed.dropna(subset=keys), keys, ["feed_date", "row_no"])
