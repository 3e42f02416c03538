"""Data quality metrics for auditing a pipeline run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr

from landfall.functions.columns import quoted
from landfall.functions.text import list_tokens


def row_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Return the `row_count` per key, or for the whole DataFrame if no keys are given."""
    return df.groupBy(*keys).agg(expr("count(*) AS row_count"))


def profile(df: DataFrame, key: str, measure: Column) -> DataFrame:
    """Return one row with the row count, distinct keys (null counts as one), key skew and mean of `measure`."""
    key_stats = (
        df.select(col(key).alias("key"), measure.cast("double").alias("measure"))
        .groupBy("key")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS n",
                    "sum(measure) AS total",
                    "count(measure) AS measured",
                ],
            )
        )
    )
    return key_stats.selectExpr(
        "coalesce(sum(n), 0) AS row_count",
        "count(*) AS distinct_keys",
        "coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS null_keys",
        "coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) AS largest_key_rows",
        "try_divide(sum(total), sum(measured)) AS measure_mean",
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate non-null keys with their `row_count` and `version_count` (number of distinct rows).

    Rows are compared by a SHA-256 digest of their content to avoid shuffling long texts.
    """
    # Adding zero normalizes -0.0 to 0.0. The two compare equal but serialize differently.
    content_sql = ", ".join(
        f"{quoted(name)}{' + 0' if data_type == 'double' else ''} AS {quoted(name)}"
        for name, data_type in df.dtypes
        if name not in ignore
    )
    digests = df.dropna(subset=list(keys)).selectExpr(
        *map(quoted, keys),
        f"unhex(sha2(to_json(struct({content_sql})), 256)) AS _digest",
    )
    return (
        row_counts(digests, *keys, "_digest")
        .groupBy(*keys)
        .agg(expr("sum(row_count) AS row_count"), expr("count(*) AS version_count"))
        .filter("row_count > 1")
    )


def count_values(df: DataFrame, columns: Sequence[str], null_label: str) -> DataFrame:
    """Return the `row_count` per `label` in each string `column` in one pass, counting nulls as `null_label`."""
    unpivoted = df.unpivot([], list(columns), "column", "label").fillna(
        {"label": null_label}
    )
    return row_counts(unpivoted, "column", "label")


def vocabulary(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the distinct tokens of a comma-separated column for each key."""
    return df.select(*keys, explode(list_tokens(column)).alias(column)).distinct()


def count_unmatched(df: DataFrame, match_column: str, keys: Sequence[str]) -> DataFrame:
    """Return the `row_count` per key of rows whose `match_column` is null after a left join."""
    return row_counts(df.filter(f"{quoted(match_column)} IS NULL"), *keys)
