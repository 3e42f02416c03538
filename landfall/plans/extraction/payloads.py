"""Classify landed responses before decoding and quarantine the failed ones."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from landfall.functions.json_values import json_value, parse_json_object
from landfall.functions.text import has_text
from landfall.operators.audit import count_unmatched
from landfall.operators.joins import anti_join, keep_allowed
from landfall.operators.reshape import with_column_no_pushdown
from landfall.operators.xml_records import is_well_formed
from landfall.runtime.scratch import materialize, materialize_unless_broadcastable
from landfall.schemas import STRING
from landfall.settings import SNAPSHOT_DATE
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import resolve_feed_dates, read_table

# Sources not listed as JSON or XML return HTML.
JSON_SOURCES = (
    "country_list",
    "country_detail",
    "city_list",
    "weather",
    "air_quality",
    "indicator_series",
    "community_events",
)
XML_SOURCES = ("listing_xml",)
FAILED_PAYLOADS = Dataset("payloads").quarantine()
_HAS_FAILED = "status IN ('rate_limited', 'error')"


class FailedPayloads(RuntimeError):
    """Raised in strict mode when any payload has a 'rate_limited' or 'error' status."""


def read_payloads(spark: SparkSession, source: str, *payload_sources: str) -> DataFrame:
    return read_table(spark, source, "landed_payloads").filter(
        col("source").isin(*payload_sources)
    )


def is_successful_response() -> Column:
    """Check for HTTP 200 and a non-blank body. HTML payloads need no further validation."""
    return (col("http_status") == 200) & has_text("body")


def parse_json_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each JSON body once into a VARIANT `document` column and add the payload's `status`.

    The APIs report some failures in the body with HTTP 200, and some empty results with HTTP 404.
    """
    document = when(col("source").isin(*JSON_SOURCES), parse_json_object("body"))
    has_error = expr("try_variant_get(document, '$.error') IS NOT NULL")
    is_failed = json_value("document", "$.status", STRING).eqNullSafe("failed")
    status = (
        when(
            has_error & json_value("document", "$.reason", STRING).contains("exceeded"),
            "rate_limited",
        )
        .when(
            is_failed
            & (json_value("document", "$.error.message", STRING) == "No data found"),
            "empty",
        )
        .when(
            expr("http_status = 200 AND document IS NOT NULL")
            & ~is_failed
            & ~has_error,
            "ok",
        )
        .otherwise("error")
    )
    return with_column_no_pushdown(payloads, "document", document).withColumn(
        "status", status
    )


def get_valid_documents(payloads: DataFrame) -> DataFrame:
    """Return the JSON payloads with status 'ok', replacing `body` with the parsed `document`."""
    return parse_json_payloads(payloads).filter("status = 'ok'").drop("status", "body")


def with_status(
    payloads: DataFrame, payload_sources: Collection[str] | None = None
) -> DataFrame:
    """Add `status` to payloads of any format: 'ok', 'empty' (the source has no data), 'rate_limited' or 'error'.

    Only XML validation needs a Python worker. It is skipped if `payload_sources` is given and has no XML source.
    """
    is_valid_markup = is_successful_response()
    if payload_sources is None or set(payload_sources) & set(XML_SOURCES):
        is_xml = col("source").isin(*XML_SOURCES)
        is_valid_markup &= ~is_xml | is_well_formed(when(is_xml, col("body")))
    parsed_df = parse_json_payloads(
        with_column_no_pushdown(payloads, "is_good_markup", is_valid_markup)
    )
    status = when(col("source").isin(*JSON_SOURCES), col("status"))
    status = status.otherwise(expr("IF(is_good_markup, 'ok', 'error')"))
    return parsed_df.select(*payloads.columns, status.alias("status"))


def get_failed_payloads(
    payloads: DataFrame, payload_sources: Collection[str] | None = None
) -> DataFrame:
    """Return the payloads that need to be refetched, with their `status`."""
    return with_status(payloads, payload_sources).filter(_HAS_FAILED)


def classify_payloads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Classify payloads as 'ok', 'empty', 'rate_limited' or 'error', and quarantine the last two.

    With `strict`, raise `FailedPayloads` after writing the quarantine if any payload failed.
    """
    classified_df = with_status(read_table(spark, source, "landed_payloads"))
    # Materialize so that each body is parsed once. Only failed payloads need their body downstream.
    classified_df = materialize(
        classified_df.withColumn("body", expr(f"IF({_HAS_FAILED}, body, NULL)"))
    )
    failed_df = classified_df.filter(_HAS_FAILED)
    Lake(spark, output).write(FAILED_PAYLOADS, failed_df, snapshot_date)
    if strict and (count := failed_df.count()):
        raise FailedPayloads(
            f"{count} payloads were rate limited or in error; see {FAILED_PAYLOADS.name}"
        )
    return classified_df.select("payload_id", "source", "request_key", "status")


class Extraction:
    """Read the `payloads` of the given sources and store the decoded output of an extraction job.

    Failed payloads never fail the job. They go to the dataset's quarantine while the rest are decoded.
    Decoded rows carry their payload's `fetched_at` for selecting the latest records; it is dropped before writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None,
        *payload_sources: str,
        feed_dates: Sequence[date] | None = None,
    ):
        self.lake = Lake(spark, output)
        self.payload_sources = payload_sources
        self.feed_dates = feed_dates
        self.payloads = read_payloads(spark, source, *payload_sources)
        if feed_dates is not None:
            self.payloads = self.payloads.filter(
                expr("date(fetched_at)").isin(*feed_dates)
            )

    def store_snapshot(
        self,
        dataset: Dataset,
        df: DataFrame,
        snapshot_date: date,
        *,
        country: Sequence[str] = (),
    ) -> DataFrame:
        """Store decoded rows under a snapshot date.

        `country` lists a country code column followed by the columns it was resolved from. Values that
        could not be resolved to a code are written to a report.
        """
        stored_df = self.lake.store(dataset, df.drop("fetched_at"), snapshot_date)
        audit_outputs = {dataset.quarantine(): self._failed(stored_df)}
        if country:
            audit_outputs[unresolved_countries(dataset)] = count_unmatched(
                stored_df, country[0], country[1:]
            )
        self.lake.write_all(audit_outputs, snapshot_date)
        return stored_df

    def store_feed(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Store decoded rows partitioned by `feed_date`, the date their payload was fetched."""
        feed_dates = resolve_feed_dates(self.feed_dates, with_feed_date(self.payloads))
        stored_df = self.lake.store_days(dataset, df.drop("fetched_at"), feed_dates)
        self.lake.write_days(
            dataset.quarantine(), with_feed_date(self._failed(stored_df)), feed_dates
        )
        return stored_df

    def _failed(self, stored_df: DataFrame) -> DataFrame:
        """Return the failed payloads. Those that produced rows are valid, so only the rest are reparsed."""
        candidates = self.payloads
        if "payload_id" in stored_df.columns and set(self.payload_sources) & {
            *JSON_SOURCES,
            *XML_SOURCES,
        }:
            unmatched_ids = anti_join(
                candidates.select("payload_id"),
                stored_df.select("payload_id").distinct(),
                ["payload_id"],
            )
            candidates = keep_allowed(
                candidates,
                materialize_unless_broadcastable(unmatched_ids),
                ["payload_id"],
            )
        return get_failed_payloads(candidates, self.payload_sources)


def with_feed_date(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("feed_date", expr("date(fetched_at)"))


def unresolved_countries(dataset: Dataset) -> Dataset:
    return dataset.report("unresolved_countries")
