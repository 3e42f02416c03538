"""Predict site categories for ticketed events with a naive Bayes text classifier.

The model is a table of counts, so subtracting an event's own term weights is exactly equivalent to training
without that event. This gives leave-one-out predictions for all events in a single pass.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.functions.columns import sql_text
from landfall.operators.joins import enrich, map_tokens
from landfall.operators.ranking import get_latest_feed_entries
from landfall.plans.events.catalog import read_category_map
from landfall.runtime.scratch import materialize
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import read_table

HIT_RATE = Dataset("models/event_categories").report("hit_rate")

# Weight of a term's corpus frequency when interpolated with its category frequency, to smooth rare terms.
BACKGROUND_SMOOTHING_WEIGHT = 0.5
_BASE_TERM_WEIGHT = 10


def compute_term_weights(events: DataFrame) -> DataFrame:
    """Tokenise `text` into one row per event and distinct word. Events with no words get one row with a null word.

    `weight` is the log-scaled term frequency, so very long texts cannot dominate. It is an integer so it can
    be subtracted exactly. `length` is the sum of the event's weights.
    """
    tokens_sql = r"explode_outer(regexp_extract_all(lower(text), r'\p{L}+', 0)) AS word"
    return (
        events.selectExpr("event_id", "known_categories", tokens_sql)
        .groupBy("event_id", "known_categories", "word")
        .agg(expr(f"bigint({_BASE_TERM_WEIGHT} * log2(1 + count(word))) AS weight"))
        .withColumn("length", expr("sum(weight) OVER (PARTITION BY event_id)"))
    )


def label_events(catalog: DataFrame, category_map: DataFrame) -> DataFrame:
    """Return the mapped `known_categories` and concatenated `text` from each event's latest record."""
    events = get_latest_feed_entries(catalog, "event_id")
    labels = map_tokens(events, ["event_id"], "subcategory", category_map)
    text_sql = "concat_ws(' ', plan_name_es, description) AS text"
    return events.join(labels, "event_id").selectExpr(
        "event_id", "mapped AS known_categories", text_sql
    )


def predict_categories(events: DataFrame) -> DataFrame:
    """Predict a `suggested_category` for each labelled or unlabelled event using leave-one-out naive Bayes."""
    term_weights = materialize(compute_term_weights(events))
    # The manually maintained category map bounds the number of categories, so one column per category is safe.
    categories = sorted(
        term_weights.selectExpr(
            "explode(known_categories) AS name", "event_id", "length"
        )
        .distinct()
        .groupBy("name")
        .agg(expr("count(*) AS events"), expr("sum(length) AS length"))
        .collect()
    )
    if not categories:
        return events.selectExpr(
            "event_id", "known_categories", "string(NULL) AS suggested_category"
        )
    indicators = [
        f"int(array_contains(known_categories, {sql_text(c.name)}))" for c in categories
    ]

    term_counts = term_weights.groupBy("word").agg(
        expr(
            f"array({', '.join(f'sum({indicator} * weight)' for indicator in indicators)}) AS uses"
        ),
        expr("sum(size(known_categories) * weight) AS all_uses"),
    )
    corpus_length = sum(category.length for category in categories)
    background_sql = _leave_one_out_frequency_sql(
        "all_uses", corpus_length, "size(known_categories)"
    )
    term_stats = enrich(term_weights, term_counts, ["word"]).withColumn(
        "background", expr(background_sql)
    )

    candidates = []
    for index, (category, indicator) in enumerate(zip(categories, indicators)):
        frequency_sql = _leave_one_out_frequency_sql(
            f"uses[{index}]", category.length, indicator
        )
        likelihood_sql = f"{1 - BACKGROUND_SMOOTHING_WEIGHT}D * {frequency_sql} + {BACKGROUND_SMOOTHING_WEIGHT}D * background"
        # ln(0) is null in Spark, which excludes words and categories that appear in no other labelled event.
        score_sql = f"ln({category.events} - {indicator}) + coalesce(sum(weight * ln({likelihood_sql})) / {_BASE_TERM_WEIGHT}, 0)"
        candidates.append(
            f"struct({score_sql} AS score, {sql_text(category.name)} AS name)"
        )
    return (
        term_stats.groupBy("event_id", "known_categories")
        .agg(expr(f"array_max(array({', '.join(candidates)})) AS best"))
        .selectExpr(
            "event_id",
            "known_categories",
            "nvl2(best.score, best.name, NULL) AS suggested_category",
        )
    )


def _leave_one_out_frequency_sql(
    term_count: str, total_length: int, times_counted: str
) -> str:
    """Build SQL for a term's relative frequency, excluding the current event's contribution."""
    return f"coalesce(try_divide({term_count} - {times_counted} * weight, {total_length} - {times_counted} * length), 0)"


def hit_rate(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of labelled events whose predicted category is one of their known categories."""
    return predictions.filter("size(known_categories) > 0").selectExpr(
        "count(*) AS labelled_events",
        "avg(int(array_contains(known_categories, suggested_category) IS TRUE)) AS hit_rate",
    )


def suggest_event_categories(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Predict site categories from event text, to classify events that the category map leaves as Other."""
    events = label_events(
        read_table(spark, source, "ticketed_events"), read_category_map(spark, source)
    )
    predictions = materialize(predict_categories(events))
    Lake(spark, output).write(HIT_RATE, hit_rate(predictions), snapshot_date)
    return predictions
