"""DuckDB reference queries that compute the expected results of the event jobs from the raw tables."""

from landfall.functions.markup import EMOJI, SPANISH_HEADINGS
from landfall.plans.places.expected_sql import CITY_MASTER_SQL, NORMALISED_CITIES_SQL
from landfall.plans.sql_fragments import (
    distance_km,
    folded,
    qualify_latest,
    extract_coordinate,
    trimmed,
    within,
)

CONFORM_COMMUNITY_EVENTS_SQL = r"""
SELECT * REPLACE ('m' || event_id AS event_id), 'community' AS partner,
       regexp_replace(
           description.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace(chr(10), '<br/>'),
           '(?s)\*\*(.*?)\*\*', '<b>\1</b>', 'g') AS description_html
FROM community_events
"""

PUBLISH_EVENTS_SQL = f"""
WITH days AS (
    SELECT *, dense_rank() OVER (ORDER BY feed_date DESC) AS age
    FROM ({CONFORM_COMMUNITY_EVENTS_SQL}) {qualify_latest("event_id, feed_date", "row_no")}),
unbroken AS (FROM days QUALIFY age = row_number() OVER (PARTITION BY event_id ORDER BY age))
SELECT * EXCLUDE (row_no, feed_date, age),
       (SELECT min(city_id) FROM lookup_maps WHERE map_name = 'cities_to_show' AND two_digit_postal_code = '28')
           AS city_id,
       min(feed_date) OVER (PARTITION BY event_id) AS first_published
FROM unbroken QUALIFY age = 1
"""

ASSIGN_EVENTS_TO_CITIES_SQL = f"""
SELECT event_id, city_id, CASE WHEN city_id IS NOT NULL THEN {distance_km("e", "c")} END AS distance_km
FROM (FROM community_events {qualify_latest("event_id", "feed_date", "row_no")}) e
LEFT JOIN ({CITY_MASTER_SQL}) c ON {within("e", "c", 20)}
{qualify_latest("event_id", "-distance_km", "-city_id")}
"""

FORMAT_EVENT_DESCRIPTIONS_SQL = rf"""
SELECT row_no, event_id,
       regexp_replace(
           regexp_replace(description, '{"|".join(SPANISH_HEADINGS)}', chr(10) || chr(10) || '\0' || chr(10), 'g'),
           '{EMOJI}+', chr(10) || '\0', 'g') AS description_es
FROM ticketed_events
"""

_TOKENS_SQL = f"""
FROM (SELECT feed_date, event_id, country, {trimmed("piece")} AS token
      FROM (SELECT *, unnest(string_split(subcategory, ',')) AS piece FROM ticketed_events))
WHERE token <> ''
"""

SUBCATEGORY_VOCABULARY_SQL = (
    f"SELECT DISTINCT feed_date, token AS subcategory FROM ({_TOKENS_SQL})"
)

MAP_EVENT_TAXONOMY_SQL = f"""
SELECT feed_date, event_id, coalesce(string_agg(DISTINCT token, ',' ORDER BY token), '') AS subcategories,
       coalesce(string_agg(DISTINCT mapped_subcategory, ',' ORDER BY mapped_subcategory), 'Other') AS site_subcategories
FROM ticketed_events LEFT JOIN ({_TOKENS_SQL}) USING (feed_date, event_id, country)
LEFT JOIN lookup_maps ON map_name = 'subcategories' AND source_subcategory = token AND mapped_subcategory <> ''
WHERE country = 'Spain' AND event_id IS NOT NULL
GROUP BY 1, 2
"""

TRANSLATE_NEW_EVENTS_SQL = f"""
SELECT 'f' || e.event_id AS event_id, '[en] ' || plan_name_es AS plan_name_en,
       '[en] ' || description_es AS description_en, feed_date AS translated_on
FROM ticketed_events e JOIN ({FORMAT_EVENT_DESCRIPTIONS_SQL}) USING (row_no)
WHERE country = 'Spain' AND e.event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY feed_date, row_no DESC) = 1
"""

_EVENTS_WITH_CITY_SQL = f"""
WITH plain AS (
    SELECT * REPLACE (coalesce({folded("replace(city, '-', '/')")}, '') AS city)
    FROM ticketed_events WHERE country = 'Spain'),
cleaned AS (
    SELECT * REPLACE (
        CASE city WHEN 'Tenerife' THEN 'Santa Cruz de Tenerife' WHEN 'Majorca' THEN 'Palma' ELSE city END AS city)
    FROM plain)
SELECT cleaned.*, city_id FROM cleaned LEFT JOIN ({NORMALISED_CITIES_SQL}) ON country_3_code = 'ESP' AND folded_city = city
"""

UNMATCHED_EVENT_CITIES_SQL = f"""
SELECT city, count(*) AS row_count, count(DISTINCT event_id) AS event_count
FROM ({_EVENTS_WITH_CITY_SQL}) WHERE city_id IS NULL GROUP BY 1
"""


def _parse_us_date_sql(column: str) -> str:
    return rf"CAST(try_strptime(regexp_extract({column}, '^\d\d?/\d\d?/\d{{4}}$'), '%m/%d/%Y') AS DATE)"


CONFORM_TICKETED_EVENTS_SQL = f"""
SELECT row_no, city_id, 'f' || e.event_id AS event_id, 'ticketed' AS partner, {_parse_us_date_sql("start_date")} AS start_date,
       {_parse_us_date_sql("end_date")} AS end_date, {extract_coordinate("coordinates", 1)} AS latitude,
       {extract_coordinate("coordinates", 2)} AS longitude, subcategories, site_subcategories, description_es, plan_name_en,
       description_en, e.* EXCLUDE (row_no, city_id, event_id, start_date, end_date, country, state, city,
                                    coordinates, description, subcategory)
FROM ({_EVENTS_WITH_CITY_SQL}) e
LEFT JOIN ({MAP_EVENT_TAXONOMY_SQL}) USING (feed_date, event_id)
JOIN ({FORMAT_EVENT_DESCRIPTIONS_SQL}) USING (row_no)
LEFT JOIN ({TRANSLATE_NEW_EVENTS_SQL}) t ON t.event_id = 'f' || e.event_id
"""

UPSERT_EVENT_ARCHIVE_SQL = f"""
SELECT * FROM ticketed_events WHERE event_id IS NOT NULL {qualify_latest("event_id", "feed_date", "row_no")}
"""
