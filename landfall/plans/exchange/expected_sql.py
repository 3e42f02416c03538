"""Expected results of the export round trips, as DuckDB SQL over the raw tables."""

from landfall.plans.sql_fragments import trimmed
from landfall.schemas import COMMUNITY_EVENTS, STRING

READ_WEATHER_TREE_SQL = """
SELECT city_id, count(*) AS row_count, min(reading_date) AS first_date, max(reading_date) AS last_date,
       count(sunrise) AS sunrise_count, max(sunset) AS last_sunset,
       max(mean_temperature_celsius) AS max_temperature_celsius
FROM daily_weather GROUP BY 1
"""

QUOTED_CSV_ROUND_TRIP_SQL = f"""
SELECT * REPLACE ({", ".join(f"nullif({f.name}, '') AS {f.name}" for f in COMMUNITY_EVENTS if f.dataType == STRING)})
FROM community_events
"""

_XML_TEXT = r"""regexp_replace(
    regexp_replace(COLUMNS(* EXCLUDE (row_no, feed_date)), '[^\t\n\r -\x{FFFD}\x{10000}-\x{10FFFF}]', '', 'g'),
    '\r\n?', chr(10), 'g')"""

EXPORT_LISTINGS_XML_SQL = (
    f"SELECT row_no, feed_date, nullif({trimmed(_XML_TEXT)}, '') FROM flat_listings"
)

LANDED_FILE_MANIFEST_SQL = """
SELECT concat(source, '/', strftime(fetched_at, '%d-%m-%Y'), '/', payload_id, '.json') AS path, source,
       CAST(fetched_at AS DATE) AS landed_date, payload_id, strlen(body) AS size_bytes
FROM landed_payloads WHERE starts_with(body, '{')
"""
