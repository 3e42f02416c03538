"""Estimate a fair rent for each listing by ridge regression of log rent on location, size, kind and facilities."""

from datetime import date
from functools import partial

from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, try_divide

from landfall.functions.numbers import plain_number
from landfall.operators.ranking import get_latest_feed_entries
from landfall.operators.reshape import union_by_name
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.schemas import FACILITIES
from landfall.settings import SNAPSHOT_DATE, SPAIN, Market
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import read_table

RENT_ERRORS = Dataset("models/rent_estimates").report("errors")

NUM_FOLDS = 5
# L2 regularisation strength, expressed as a number of pseudo-observations in which a feature has no effect.
PRIOR_LISTINGS = 2.0

# Clip log predictions to this magnitude so that exp() returns a positive, finite double.
_LOG_LIMIT = 700

_CATEGORICAL_FEATURES = {
    "kind": "kind_label",
    "type": "type_label",
    "province": "left(location.postal_code, 2)",
    "city": "location.city",
    "unsized": "IF(size > 0, NULL, coalesce(kind_label, ''))",
    **{name: f"facilities.{name}.value" for name in FACILITIES if name != "total_size"},
}
# Log size is centred on a typical room and scaled up so that regularisation barely shrinks its coefficient.
_SIZE_FEATURE = "IF(size > 0, 5 * (ln(size) - ln(30)), 0)"


def _extract_features(listings: DataFrame) -> DataFrame:
    """Return each listing's price, fold and feature vector. Features exclude cost fields to avoid target leakage."""
    categorical_sql = ", ".join(
        f"concat('{name}=', coalesce({value}, ''))"
        for name, value in _CATEGORICAL_FEATURES.items()
    )
    raw_features = materialize(
        listings.withColumn(
            "size", plain_number("facilities.total_size.value")
        ).selectExpr(
            "id",
            "IF(costs.price > 0, costs.price, NULL) AS price_cents",
            "ln(costs.price) AS label",
            f"pmod(xxhash64(id), {NUM_FOLDS}) AS fold",
            f"array({categorical_sql}) AS traits",
            f"{_SIZE_FEATURE} AS log_size",
        )
    )
    vocab_size = raw_features.select(explode("traits")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="flags", vocabSize=max(vocab_size, 1)
    ).fit(raw_features)
    assembler = VectorAssembler(inputCols=["flags", "log_size"], outputCol="features")
    return assembler.transform(vectorizer.transform(raw_features))


def estimate_rents(listings: DataFrame) -> DataFrame:
    """Return each listing's `id`, `price_cents` and out-of-fold prediction `estimate_cents`."""
    features = _extract_features(listings)
    totals = features.groupBy("fold").agg(
        expr("count(label) AS labelled"), expr("sum(label) AS total")
    )
    fold_stats = {row.fold: row for row in totals.collect()}
    num_labelled = sum(row.labelled for row in fold_stats.values())

    def predict_fold(fold: int) -> DataFrame:
        held_out = features.filter(col("fold") == fold)
        num_train = num_labelled - fold_stats[fold].labelled
        if num_train:
            ridge = LinearRegression(
                solver="l-bfgs",
                regParam=PRIOR_LISTINGS / num_train,
                standardization=False,
            )
            return ridge.fit(
                features.filter(f"fold <> {fold} AND label IS NOT NULL")
            ).transform(held_out)
        # All labelled listings are in this fold, so fall back to the leave-one-out mean.
        other_labels_sum = lit(fold_stats[fold].total) - expr("coalesce(label, 0)")
        return held_out.withColumn(
            "prediction",
            try_divide(other_labels_sum, expr(f"{num_labelled} - nvl2(label, 1, 0)")),
        )

    fold_predictions = run_concurrently(
        listings.sparkSession, *(partial(predict_fold, fold) for fold in fold_stats)
    )
    predictions = (
        union_by_name(fold_predictions)
        if fold_predictions
        else features.withColumn("prediction", col("label"))
    )
    clipped_sql = f"sign(prediction) * least(abs(prediction), {_LOG_LIMIT})"
    return predictions.selectExpr(
        "id", "price_cents", f"exp({clipped_sql}) AS estimate_cents"
    )


def evaluate_rent_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute error on labelled listings for the model and a median baseline."""
    median = estimates.selectExpr("percentile_approx(price_cents, 0.5)").scalar()
    return estimates.withColumn("median_cents", median).selectExpr(
        "count(price_cents) AS labelled_listings",
        "avg(abs(estimate_cents - price_cents)) AS model_error_cents",
        "avg(abs(median_cents - price_cents)) AS median_guess_error_cents",
    )


def rent_estimates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    market: Market = SPAIN,
) -> DataFrame:
    """Estimate a fair rent for each nested listing to identify underpriced and overpriced homes."""
    listings = get_latest_feed_entries(
        read_table(spark, source, "nested_listings"), "id"
    )
    is_in_market = (col("location.country_code") == market.alpha_2) & (
        col("costs.currency") == market.currency
    )
    estimates = materialize(estimate_rents(listings.filter(is_in_market)))
    Lake(spark, output).write(
        RENT_ERRORS, evaluate_rent_estimates(estimates), snapshot_date
    )
    return estimates
