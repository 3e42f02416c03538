"""DuckDB reference queries that compute the expected audit results from the raw tables."""

from landfall.plans.sql_fragments import plain_number

DUPLICATE_FEED_IDS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, feed_date, CAST({key} AS VARCHAR) AS entry_id, CAST(sum(copies) AS BIGINT) AS row_count,
           count(*) AS version_count
    FROM (SELECT * EXCLUDE (row_no), count(*) AS copies FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL)
    GROUP BY feed_date, {key} HAVING sum(copies) > 1
    """
    for feed, table, key in (
        ("nested", "nested_listings", "id"),
        ("flat", "flat_listings", "id"),
        ("community", "community_events", "event_id"),
        ("ticketed", "ticketed_events", "event_id"),
    )
)

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS distinct_keys,
           count(*) - count({key}) AS null_keys,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM {table} GROUP BY {key})) AS largest_key_rows,
           avg({measure}) AS measure_mean
    FROM {table}
    """
    for table, key, measure in (
        ("city_details", "geonameid", "population"),
        ("daily_weather", "city_id", "mean_temperature_celsius"),
        ("hourly_readings", "city_id", "european_aqi"),
        ("nested_listings", "id", "costs.price"),
        ("flat_listings", "id", plain_number("price")),
        ("community_events", "event_id", "going_count"),
        ("ticketed_events", "event_id", "minimum_price"),
    )
)

RESOLVE_COUNTRY_CODES_SQL = """
WITH spellings AS (
    SELECT coalesce(name, '') AS spelling, coalesce(code, '') AS alpha_2, count(*) AS row_count
    FROM (SELECT location.country AS name, location.country_code AS code FROM nested_listings
          UNION ALL SELECT country, NULL FROM flat_listings
          UNION ALL SELECT country, NULL FROM ticketed_events
          UNION ALL SELECT country_name, NULL FROM place_prices)
    GROUP BY 1, 2),
found AS (
    SELECT *,
           (SELECT min(country_3_code) FROM country_details
            WHERE spelling <> '' AND lower(spelling) IN (lower(name), lower(country_2_code), lower(country_3_code)))
               AS by_name,
           (SELECT min(country_3_code) FROM country_details WHERE alpha_2 <> '' AND country_2_code = upper(alpha_2))
               AS by_code,
           (SELECT arg_max(country_code, row_no) FROM lookup_maps
            WHERE map_name = 'country_aliases' AND spelling <> '' AND country_name = spelling) AS by_alias
    FROM spellings)
SELECT spelling AS country_name, alpha_2, coalesce(by_name, by_code, by_alias) AS country_3_code,
       CASE WHEN by_name IS NOT NULL THEN 'name' WHEN by_code IS NOT NULL THEN 'code'
            WHEN by_alias IS NOT NULL THEN 'alias' ELSE 'unknown' END AS method, row_count
FROM found
"""
