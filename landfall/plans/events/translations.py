"""English names and descriptions of ticketed events, cached to avoid paying for the same translation twice."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit

from landfall.functions.markup import break_sections
from landfall.functions.text import default_if_empty
from landfall.operators.joins import join_all
from landfall.operators.ranking import get_latest_feed_entries
from landfall.operators.translation import OUTAGE, Translator, translate
from landfall.plans.events.catalog import TICKETED_PREFIX, filter_by_market
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently
from landfall.runtime.sizing import spread
from landfall.schemas import DATE, LONG, build_struct, texts
from landfall.settings import SNAPSHOT_DATE, SPAIN, Market
from landfall.sources import storage
from landfall.sources.lake import Dataset, Lake
from landfall.sources.tables import resolve_feed_dates, read_feed
from landfall.sources.text_files import read_keyed_texts, write_files

TRANSLATION_CACHE = "translations"
TRANSLATION_REQUESTS = "requests/translations"
FAILED_TRANSLATIONS = Dataset(TRANSLATION_CACHE, date_column="feed_date").report(
    "failures"
)

_CACHE_SCHEMA = build_struct(
    **texts("event_id", "plan_name_en", "description_en"),
    translated_on=DATE,
    source_digest=LONG,
)
_TRANSLATED_COLUMNS = {
    "plan_name_es": "plan_name_en",
    "description_es": "description_en",
}


class TranslatorUnavailableError(RuntimeError):
    """Raised when the translation service does not respond."""


def dry_run_translator(sources: list[str]) -> list[str]:
    """Prefix texts with `[en]` instead of translating them, for runs without a translation service."""
    return ["[en] " + text for text in sources]


class TranslationCache:
    """Persistent translation cache keyed by namespaced event id. Entries are never evicted."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.table = lake.keyed_table(TRANSLATION_CACHE, ["event_id"])

    def read(self) -> DataFrame:
        return self.table.read(_CACHE_SCHEMA).drop("source_digest")

    def missing(self, events: DataFrame, retranslate_edits: bool = False) -> DataFrame:
        """Return the latest Spanish texts of uncached events, and of stale ones if `retranslate_edits` is set."""
        texts_es = get_latest_feed_entries(events, "event_id").select(
            concat(lit(TICKETED_PREFIX), "event_id").alias("event_id"),
            "plan_name_es",
            break_sections("description").alias("description_es"),
            expr("feed_date AS translated_on"),
            expr("xxhash64(plan_name_es, 0, description) AS source_digest"),
        )
        join_keys = ["event_id", "source_digest"] if retranslate_edits else ["event_id"]
        return texts_es.join(
            self.table.read(_CACHE_SCHEMA), join_keys, "left_anti"
        ).select(texts_es.columns)

    def update(
        self,
        events: DataFrame,
        days: Sequence[date],
        translator: Translator,
        retranslate_edits: bool = False,
    ) -> None:
        """Translate cache misses, one feed date at a time.

        Each day's translations are persisted before they are read, so downstream actions do not call the
        translator again. Failures are reported instead of cached, and are retried when the event next appears.
        If the service is down, the job fails after persisting the successful translations.
        """
        write_to_cache = self.table.upsert if retranslate_edits else self.table.append
        for day in days:
            # Texts from an earlier feed date must not be treated as edits.
            if not retranslate_edits or str(day) >= self.table.label:
                requests = self.missing(
                    events.filter(col("feed_date") == day), retranslate_edits
                )
                observation = Observation()
                # Outages sort before rejected requests, so min() reports an outage as the cause if there was one.
                failure_metrics = count("failure").alias("failed"), F.min(
                    "failure"
                ).alias("cause")
                results = translate(requests, _TRANSLATED_COLUMNS, translator).observe(
                    observation, *failure_metrics
                )
                write_to_cache(
                    results.filter("failure IS NULL").drop("failure"), str(day)
                )
                self._report(requests, day, **observation.get)

    def _report(
        self, requests: DataFrame, day: date, failed: int, cause: str | None
    ) -> None:
        if failed or self.lake.is_finished(FAILED_TRANSLATIONS, day):
            untranslated = requests.join(
                self.table.last_written()[0], "event_id", "left_anti"
            )
            self.lake.write(
                FAILED_TRANSLATIONS,
                untranslated.select("event_id", lit(str(cause)).alias("cause")),
                day,
            )
        if failed and cause.startswith(OUTAGE):
            raise TranslatorUnavailableError(
                f"{failed} events of {day} were not translated; {cause}"
            )

    def add(self, translations: DataFrame, day: date) -> None:
        """Append externally produced translations for events that are not cached yet."""
        uncached = translations.join(self.read(), "event_id", "left_anti")
        cache_entries = uncached.withColumns(
            {"translated_on": lit(day), "source_digest": expr("bigint(NULL)")}
        )
        self.table.append(cache_entries.select(_CACHE_SCHEMA.names), str(day))


def translate_new_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
    translator: Translator = dry_run_translator,
    retranslate_edits: bool = False,
    market: Market = SPAIN,
) -> DataFrame:
    """Incrementally update the translation cache, so that each ticketed event is translated only once."""
    events = filter_by_market(
        read_feed(spark, source, "ticketed_events", feed_dates), market
    )
    cache = TranslationCache(Lake(spark, output))
    cache.update(
        events, resolve_feed_dates(feed_dates, events), translator, retranslate_edits
    )
    return cache.read()


def read_translations(
    spark: SparkSession, root: str, language: str = "en"
) -> DataFrame:
    """Read the output of a file-based translation service: `<field>/<language>.<event id>`.

    Returns only the events that have both a `plan_name` and a `description` file.
    """

    def read_field(name: str) -> DataFrame:
        files = read_keyed_texts(
            spark, f"{root}/{name}", rf"(?:^|/)\Q{language}.\E([^/]+)$"
        )
        return files.toDF("event_id", f"{name}_{language}")

    field_dfs = run_concurrently(
        spark, partial(read_field, "plan_name"), partial(read_field, "description")
    )
    return join_all(field_dfs, ["event_id"], "inner")


def exchange_translation_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed_dates: Sequence[date] | None = None,
    replies: str | None = None,
    market: Market = SPAIN,
) -> DataFrame:
    """Cache replies from a file-based translation service and write requests for the remaining cache misses.

    Writes one file per event and field to a new numbered folder under the latest feed date, so the latest
    folder contains exactly the pending requests. Returns a manifest of those files. Both fields are always
    requested, with a single space as the placeholder for missing text, so that every reply includes both.
    """
    lake = Lake(spark, output)
    cache = TranslationCache(lake)
    events = filter_by_market(
        read_feed(spark, source, "ticketed_events", feed_dates), market
    )
    day = max(resolve_feed_dates(feed_dates, events), default=SNAPSHOT_DATE)
    if replies:
        cache.add(read_translations(spark, replies).replace(" ", None), day)

    unpivot_expr = "stack(2, 'plan_name', plan_name_es, 'description', description_es) AS (field, text)"
    requests = cache.missing(events).selectExpr("event_id", unpivot_expr)
    existing_folders = storage.list_child_names(
        spark, lake.path(f"{TRANSLATION_REQUESTS}/{day}")
    )
    folder = f"{day}/{max(map(int, filter(str.isdecimal, existing_folders)), default=0) + 1:04d}"
    storage.make_folder(spark, lake.path(f"{TRANSLATION_REQUESTS}/{folder}"))
    path = expr(f"concat('{folder}/', field, '/', event_id) AS path")
    files = materialize(
        requests.select(
            "event_id", "field", path, default_if_empty("text", " ").alias("content")
        )
    )
    write_files(spread(files), lake.path(TRANSLATION_REQUESTS))
    return files.selectExpr(
        "event_id", "field", "path", "length(content) AS character_count"
    )
