"""Expected stream results once all input is processed, as DuckDB SQL over the raw tables."""

from landfall.plans.places.expected_sql import AIR_MEAN, CITY_MASTER_SQL, WEATHER_MEANS
from landfall.plans.sql_fragments import qualify_latest

STREAM_MONTHLY_READINGS_SQL = f"""
SELECT city_id, timezone, CAST(year(reading_time) AS INT) AS year, CAST(month(reading_time) AS INT) AS month,
       count(*) AS reading_count, {WEATHER_MEANS}, {AIR_MEAN}
FROM hourly_readings WHERE city_id IN (SELECT city_id FROM ({CITY_MASTER_SQL})) GROUP BY ALL
"""

_READING_KEYS = "city_id, series, reading_time"

STREAM_LATEST_READINGS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY {_READING_KEYS}) AS delivery_count FROM hourly_readings
{qualify_latest(_READING_KEYS, "fetched_at", "cloud_cover_percent", "humidity_percent", "european_aqi", "timezone")}
"""

STREAM_WEATHER_WITH_AIR_SQL = """
SELECT city_id, CAST(reading_time AS DATE) AS reading_date, CAST(count(*) AS INT) AS paired_hours,
       CAST(count(*) FILTER (cloud < 25 AND aqi < 40) AS INT) AS pleasant_hours, max(aqi) AS worst_aqi
FROM (SELECT city_id, reading_time, max(cloud_cover_percent) AS cloud
      FROM hourly_readings WHERE series = 'hourly_weather' GROUP BY ALL)
JOIN (SELECT city_id, reading_time, max(european_aqi) AS aqi
      FROM hourly_readings WHERE series = 'air_quality' GROUP BY ALL) USING (city_id, reading_time)
WHERE cloud IS NOT NULL AND aqi IS NOT NULL
GROUP BY ALL
"""

STREAM_LISTING_STATE_SQL = """
SELECT id, first_seen, last_seen, oldest.price AS first_price_cents, newest.price AS price_cents, newest.currency,
       coalesce(oldest.price > 0 AND newest.price > 0 AND oldest.currency = newest.currency
                AND newest.price < oldest.price, false) AS is_reduced
FROM (SELECT id, min(feed_date) AS first_seen, max(feed_date) AS last_seen,
             first(costs ORDER BY feed_date, row_no) AS oldest, last(costs ORDER BY feed_date, row_no) AS newest
      FROM nested_listings GROUP BY 1)
"""
