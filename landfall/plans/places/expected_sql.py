"""DuckDB reference queries that compute the expected output of the place jobs from the raw tables."""

from landfall.plans.sql_fragments import (
    bucketize,
    file_stem,
    folded,
    qualify_latest,
    has_valid_coordinates,
    plain_number,
    rounded_mean,
    trimmed,
    truncated_mean,
    within,
)

_CITIES_SQL = f"""
SELECT geonameid AS city_id, name, population, latitude, longitude, country_2_code, country_3_code,
       division_geonameid, continent_name
FROM city_details
LEFT JOIN (SELECT DISTINCT country_3_code, continent_name FROM country_details) USING (country_3_code)
{qualify_latest("geonameid", "row_no")}
"""

CITY_MASTER_SQL = f"""
WITH cities AS ({_CITIES_SQL})
SELECT * FROM cities c
WHERE NOT EXISTS (FROM cities b WHERE b.population > 1000000 AND c.population < 1000000 AND {within("c", "b", 20)})
"""

NEAR_CITIES_SQL = f"""
WITH cities AS ({_CITIES_SQL})
SELECT c.*, list(b.city_id ORDER BY b.city_id) AS big_city_ids
FROM cities c JOIN cities b ON b.population > 1000000 AND {within("c", "b", 20)}
GROUP BY ALL
"""

PREVIEW_NEAR_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY population DESC NULLS LAST, city_id) AS INT) AS place,
       city_id, name, population
FROM ({NEAR_CITIES_SQL}) WHERE country_3_code = 'ESP' QUALIFY place <= 100
"""

METRO_AREAS_SQL = f"""
WITH RECURSIVE sizeable AS (FROM ({_CITIES_SQL}) c WHERE population >= 100000 AND {has_valid_coordinates("c")}),
links AS (SELECT a.city_id AS here, b.city_id AS there FROM sizeable a JOIN sizeable b ON {within("a", "b", 20)}),
reached AS (
    SELECT city_id, city_id AS other FROM sizeable
    UNION SELECT city_id, there FROM reached JOIN links ON other = here)
SELECT r.city_id, first(other ORDER BY population DESC, other) AS metro_id, count(*) AS city_count,
       CAST(sum(population) AS BIGINT) AS metro_population
FROM reached r JOIN sizeable s ON s.city_id = other GROUP BY 1
"""

NORMALISED_CITIES_SQL = f"""
FROM (SELECT *, {folded("name")} AS folded_city FROM ({CITY_MASTER_SQL})) WHERE {trimmed("folded_city")} <> ''
"""
_CITY_PRICES_SQL = f"""
SELECT *, coalesce({folded("city_name")}, '') AS folded_name
FROM place_prices WHERE starts_with(file_path, 'cities/')
"""
_NAME_MATCH_CONDITION = f"""country_code = country_3_code AND {trimmed("folded_name")} <> ''
AND (contains(folded_name, folded_city) OR contains(folded_city, folded_name))"""

CITY_COSTS_SQL = f"""
WITH prices AS ({_CITY_PRICES_SQL}),
matches AS (
    FROM (SELECT DISTINCT country_code, folded_name FROM prices) JOIN ({NORMALISED_CITIES_SQL}) ON {_NAME_MATCH_CONDITION})
SELECT row_no, city_id, folded_city AS city_name, country_3_code, country_name,
       {file_stem("file_path")} AS cost_id, {plain_number("cost")} AS cost
FROM prices JOIN matches USING (country_code, folded_name)
"""

COUNTRY_COSTS_SQL = f"""
SELECT row_no, country_code, country_name, {file_stem("file_path")} AS cost_id, {plain_number("cost")} AS cost
FROM place_prices WHERE starts_with(file_path, 'countries/')
"""

COST_MATCH_REPORT_SQL = f"""
SELECT country_code, folded_name, price_rows,
       count(*) FILTER (folded_city = folded_name) AS exact_matches, count(city_id) AS loose_matches,
       CASE count(city_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'single' ELSE 'ambiguous' END AS status
FROM (SELECT country_code, folded_name, count(*) AS price_rows FROM ({_CITY_PRICES_SQL}) GROUP BY ALL)
LEFT JOIN ({NORMALISED_CITIES_SQL}) ON {_NAME_MATCH_CONDITION}
GROUP BY 1, 2, 3
"""

BEST_CITY_MATCH_SQL = f"""
SELECT country_code, city_name, city_id, name AS matched_name,
       CAST(abs(length(folded_name) - length(folded_city)) AS INT) AS length_gap
FROM (SELECT DISTINCT country_code, city_name, folded_name FROM ({_CITY_PRICES_SQL}))
JOIN ({NORMALISED_CITIES_SQL}) ON {_NAME_MATCH_CONDITION}
{qualify_latest("country_code, city_name", "-length_gap", "-city_id")}
"""

OBSERVED_COSTS_SQL = f"""FROM (FROM ({CITY_COSTS_SQL}) {qualify_latest("city_id, cost_id", "row_no")}) WHERE cost > 0"""

CITY_COST_INDEX_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY country_3_code ORDER BY cost_index) AS INT) AS country_rank
FROM (SELECT city_id, country_3_code, CAST(count(*) AS INT) AS item_count,
             round(100 * exp(avg(ln(cost / base))), 2) AS cost_index
      FROM (SELECT *, median(cost) OVER (PARTITION BY cost_id) AS base FROM ({OBSERVED_COSTS_SQL}))
      GROUP BY 1, 2 HAVING count(*) >= 10)
"""

_LAST_FIGURE_COLUMNS = f"""2000 + CAST(nullif(regexp_extract(reference_period, '/([0-9][0-9])$', 1), '') AS INT) AS year,
{plain_number("last_figure")} AS value, lower(unit) AS unit"""
_YEAR_ENTRY_PATTERN = (
    r"""\s*[''"](\d{4})[''"]\s*:\s*(None|-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?)\s*"""
)

COUNTRY_INDICATORS_SQL = rf"""
WITH files AS (
    SELECT *, {file_stem("file_path")} AS indicator_type
    FROM country_figures WHERE starts_with(file_path, 'indicators/'))
SELECT row_no, country_code, indicator_type,
       CAST(unnest(regexp_extract_all(values_per_year, '{_YEAR_ENTRY_PATTERN}', 1)) AS INT) AS year,
       TRY_CAST(unnest(regexp_extract_all(values_per_year, '{_YEAR_ENTRY_PATTERN}', 2)) AS DOUBLE) AS value,
       CAST(NULL AS VARCHAR) AS unit
FROM files
WHERE indicator_type IN ('inflation', 'unemployment_rate', 'purchasing_power_parity')
  AND regexp_full_match(values_per_year, '\s*\{{{_YEAR_ENTRY_PATTERN}(,{_YEAR_ENTRY_PATTERN})*\}}\s*')
UNION ALL
SELECT row_no, country_code, indicator_type, {_LAST_FIGURE_COLUMNS} FROM files WHERE indicator_type = 'job_vacancies'
"""

COUNTRY_TAXES_SQL = f"""
SELECT row_no, country_code, {file_stem("file_path")} AS tax_type, {_LAST_FIGURE_COLUMNS}
FROM country_figures WHERE starts_with(file_path, 'taxes/')
"""

LATEST_COUNTRY_FIGURES_SQL = f"""
SELECT country_code, kind, indicator_type AS figure_type, year, value, unit
FROM (SELECT *, 'indicator' AS kind FROM ({COUNTRY_INDICATORS_SQL})
      UNION ALL SELECT *, 'tax' FROM ({COUNTRY_TAXES_SQL}))
WHERE year <= 2023 {qualify_latest("country_code, kind, indicator_type", "year", "row_no")}
"""


def _avg_time_of_day_sql(event: str) -> str:
    seconds = truncated_mean(
        f"hour({event}) * 3600 + minute({event}) * 60 + second({event})"
    )
    return f"""{seconds} // 3600 AS avg_{event}_hour, {seconds} % 3600 // 60 AS avg_{event}_minute,
               {seconds} % 60 AS avg_{event}_second"""


_DAILY_MEANS = f"""{rounded_mean("mean_temperature_celsius", 2)} AS avg_daily_temp_celsius,
{rounded_mean("precipitation_hours", 2)} AS avg_daily_precipitation_hours"""
WEATHER_MEANS = f"""{truncated_mean("cloud_cover_percent")} AS avg_cloud_cover_percent,
{truncated_mean("humidity_percent")} AS avg_humidity_2m_percent"""
AIR_MEAN = f"{truncated_mean('european_aqi')} AS avg_european_aqi"
_CLIMATE_COLUMNS = """avg_cloud_cover_percent, avg_humidity_2m_percent, avg_daily_temp_celsius,
avg_daily_precipitation_hours, avg_european_aqi"""

MONTHLY_WEATHER_SQL = f"""
SELECT city_id, timezone, month, COLUMNS('avg_sun'), {_CLIMATE_COLUMNS}, avg_daylight_hours
FROM (SELECT city_id, timezone, CAST(month(reading_date) AS INT) AS month, {_avg_time_of_day_sql("sunrise")}, {_avg_time_of_day_sql("sunset")},
             {_DAILY_MEANS}, {rounded_mean("epoch(sunset) - epoch(sunrise)", 0, 3600)} AS avg_daylight_hours
      FROM daily_weather GROUP BY 1, 2, 3)
JOIN (SELECT city_id, timezone, month(reading_time) AS month, {WEATHER_MEANS}
      FROM hourly_readings WHERE series = 'hourly_weather' GROUP BY ALL) USING (city_id, timezone, month)
JOIN (SELECT city_id, timezone, month(reading_time) AS month, {AIR_MEAN}
      FROM hourly_readings WHERE series = 'air_quality' GROUP BY ALL) USING (city_id, timezone, month)
WHERE city_id IN (SELECT city_id FROM ({CITY_MASTER_SQL}))
"""


def _year_month_coverage_sql(time_column: str, count_alias: str) -> str:
    return f"""city_id, timezone, CAST(year({time_column}) AS INT) AS year, CAST(month({time_column}) AS INT) AS month,
               count(DISTINCT {time_column}) AS {count_alias}"""


YEARLY_WEATHER_MONTHS_SQL = f"""
SELECT city_id, timezone, year, month, coalesce(d, 0) AS days_covered, coalesce(w, 0) AS weather_hours,
       coalesce(a, 0) AS air_hours, {_CLIMATE_COLUMNS}
FROM (SELECT {_year_month_coverage_sql("reading_date", "d")}, {_DAILY_MEANS} FROM daily_weather GROUP BY 1, 2, 3, 4)
FULL JOIN (SELECT {_year_month_coverage_sql("reading_time", "w")}, {WEATHER_MEANS}
           FROM hourly_readings WHERE series = 'hourly_weather' GROUP BY ALL) USING (city_id, timezone, year, month)
FULL JOIN (SELECT {_year_month_coverage_sql("reading_time", "a")}, {AIR_MEAN}
           FROM hourly_readings WHERE series = 'air_quality' GROUP BY ALL) USING (city_id, timezone, year, month)
"""

AIR_QUALITY_EPISODES_SQL = """
WITH poor AS (
    SELECT city_id, reading_time, max(european_aqi) AS aqi
    FROM hourly_readings WHERE series = 'air_quality' GROUP BY ALL HAVING aqi >= 60),
starts AS (
    SELECT city_id, reading_time AS started_at FROM poor p
    WHERE NOT EXISTS (FROM poor q WHERE q.city_id = p.city_id AND q.reading_time = p.reading_time - INTERVAL 1 HOUR))
SELECT poor.city_id, started_at, max(reading_time) AS ended_at, CAST(count(*) AS INT) AS hour_count,
       max(aqi) AS peak_aqi
FROM poor ASOF JOIN starts ON poor.city_id = starts.city_id AND reading_time >= started_at
GROUP BY ALL HAVING count(*) >= 3
"""

_LEVELS = "very low, low, moderate, high, very high"

CITY_TAGS_SQL = f"""
WITH climate AS (
    SELECT city_id, timezone, {rounded_mean("avg_cloud_cover_percent", 0)} AS cloud,
           {rounded_mean("avg_humidity_2m_percent", 0)} AS humidity,
           {rounded_mean("avg_daily_temp_celsius", 2)} AS celsius,
           {rounded_mean("avg_daily_precipitation_hours", 2)} AS rain,
           {rounded_mean("avg_european_aqi", 0)} AS aqi, {rounded_mean("avg_daylight_hours", 0)} AS daylight
    FROM ({MONTHLY_WEATHER_SQL}) GROUP BY 1, 2)
SELECT city_id, timezone, name, population, country_3_code, cloud AS avg_cloud_cover_percent,
       humidity AS avg_humidity_2m_percent, celsius AS avg_daily_temp_celsius,
       rain AS avg_daily_precipitation_hours, aqi AS avg_european_aqi, daylight AS avg_daylight_hours,
       {bucketize("cloud", "10, 25, 50, 75", "clear, mostly clear, partly cloudy, mostly cloudy, very cloudy")}
           AS cloud_coverage_tag,
       {bucketize("humidity", "40, 55, 70, 85", "very dry, dry, moderate, humid, very humid")} AS humidity_tag,
       {bucketize("celsius", "0, 10, 20, 30", "very cold, cold, mild, hot, very hot")} AS temp_tag,
       {bucketize("rain", "1, 2, 3, 4, 5", "dry, slightly dry, moderate, moderately wet, wet, very wet")}
           AS precipitation_tag,
       {bucketize("aqi", "20, 40, 60, 80, 100", "good, fair, moderate, poor, very poor, extremely poor")}
           AS air_quality_tag,
       {bucketize("daylight", "4, 8, 12, 16", _LEVELS)} AS daylight_hours_tag,
       {bucketize("population", "200000, 500000, 1000000, 5000000", "small, moderate, big, very big, giant")}
           AS city_size_tag,
       continent_name AS continent_tag
FROM climate JOIN ({CITY_MASTER_SQL}) USING (city_id)
"""

TAG_FREQUENCIES_SQL = f"""
SELECT tag, label, count(*) AS city_count
FROM (UNPIVOT (SELECT coalesce(COLUMNS('_tag$'), 'unknown') FROM ({CITY_TAGS_SQL}))
      ON COLUMNS(*) INTO NAME tag VALUE label)
GROUP BY ALL
"""

_QUOTED_STRING_PATTERN = """(''[^'']*''|"[^"]*")"""
_LANGUAGE_ENTRY_PATTERN = (
    rf"\s*{_QUOTED_STRING_PATTERN}\s*:\s*{_QUOTED_STRING_PATTERN}\s*"
)
_COUNTRIES_SQL = rf"""
SELECT DISTINCT * REPLACE (
    CASE WHEN regexp_full_match(languages, '\s*\{{{_LANGUAGE_ENTRY_PATTERN}(,{_LANGUAGE_ENTRY_PATTERN})*\}}\s*')
    THEN list_transform(regexp_extract_all(languages, '{_LANGUAGE_ENTRY_PATTERN}'), lambda entry: struct_pack(
        code := regexp_extract(entry, '{_LANGUAGE_ENTRY_PATTERN}', 1)[2:-2],
        name := regexp_extract(entry, '{_LANGUAGE_ENTRY_PATTERN}', 2)[2:-2])) END AS languages)
FROM country_details
"""

COUNTRY_TAGS_SQL = rf"""
WITH figures AS (
    SELECT country_code, figure_type, value FROM ({LATEST_COUNTRY_FIGURES_SQL})
    WHERE kind = 'indicator' AND figure_type IN ('inflation', 'unemployment_rate')
    UNION ALL
    SELECT country_code, tax_type, value FROM ({COUNTRY_TAXES_SQL}) {qualify_latest("country_code, tax_type", "row_no")}),
wide AS (
    SELECT country_code AS country_3_code, max(value) FILTER (figure_type = 'inflation') AS inflation,
           max(value) FILTER (figure_type = 'unemployment_rate') AS jobless,
           max(value) FILTER (figure_type = 'income_tax_rate') AS income,
           max(value) FILTER (figure_type = 'sales_tax_rate') AS sales,
           max(value) FILTER (figure_type = 'social_security_rate') AS social
    FROM figures GROUP BY 1),
countries AS (
    SELECT *, TRY_CAST(regexp_extract(area_size, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS area FROM ({_COUNTRIES_SQL}))
SELECT country_3_code,
       {bucketize("inflation", "0, 2, 5, 10", "deflation, stable, high, very high, hyperinflation")} AS inflation_tag,
       {bucketize("jobless", "3, 6, 8, 10", "full employment, low unemployment, moderate unemployment, high, very high")}
           AS unemployment_tag,
       {bucketize("income", "10, 20, 30, 40", _LEVELS)} AS income_tax_tag,
       {bucketize("sales", "5, 10, 15, 20", _LEVELS)} AS sales_tax_tag,
       {bucketize("social", "5, 10, 15, 20", _LEVELS)} AS social_security_tag,
       array_to_string(list_transform(languages, lambda l: replace(l.name, ' language', '')), ',') AS languages_tag,
       {bucketize("area", "1000, 100000, 1000000, 5000000", "very small, small, moderate, big, very big")}
           AS country_size_tag
FROM wide FULL JOIN countries USING (country_3_code)
"""

RELOCATION_SHORTLIST_SQL = f"""
SELECT continent_tag,
       CAST(row_number() OVER (PARTITION BY continent_tag ORDER BY cost_index, city_id) AS INT) AS place,
       city_id, name, country_3_code, cost_index, temp_tag, air_quality_tag, city_size_tag, income_tax_tag,
       unemployment_tag
FROM (FROM ({CITY_TAGS_SQL}) {qualify_latest("city_id", "timezone")})
JOIN ({CITY_COST_INDEX_SQL}) USING (city_id, country_3_code)
LEFT JOIN ({COUNTRY_TAGS_SQL}) USING (country_3_code)
WHERE temp_tag IN ('mild', 'hot') AND air_quality_tag IN ('good', 'fair') AND continent_tag IS NOT NULL
QUALIFY place <= 10
"""

_SHOWN_CITIES_SQL = f"""
FROM ({NORMALISED_CITIES_SQL}) WHERE country_3_code = 'ESP'
AND folded_city IN (SELECT {folded("city_name")} FROM lookup_maps WHERE map_name = 'cities_to_show')
"""


def _prices_by_key_sql(key: str, costs_sql: str) -> str:
    return f"""SELECT {key}, list(struct_pack(cost_id, cost) ORDER BY cost_id) AS prices
               FROM (FROM ({costs_sql}) {qualify_latest(f"{key}, cost_id", "row_no")}) GROUP BY 1"""


def _monthly_list_sql(fields: str) -> str:
    return f"list(struct_pack(month, {fields}) ORDER BY month)"


CITY_DOCUMENTS_SQL = f"""
SELECT city_id, name, population, country_2_code, country_3_code, continent_name, division_geonameid, latitude,
       longitude, prices, weather, weather_air, weather_sunrise, weather_sunset, community_links
FROM ({_SHOWN_CITIES_SQL})
LEFT JOIN ({_prices_by_key_sql("city_id", CITY_COSTS_SQL)}) USING (city_id)
LEFT JOIN (
    SELECT city_id, {_monthly_list_sql("timezone, avg_daily_temp_celsius, avg_daily_precipitation_hours")} AS weather,
           {_monthly_list_sql("avg_cloud_cover_percent, avg_humidity_2m_percent, avg_european_aqi")} AS weather_air,
           {_monthly_list_sql("avg_sunrise_hour, avg_sunrise_minute, avg_sunrise_second")} AS weather_sunrise,
           {_monthly_list_sql("avg_sunset_hour, avg_sunset_minute, avg_sunset_second, avg_daylight_hours")} AS weather_sunset
    FROM (FROM ({MONTHLY_WEATHER_SQL}) {qualify_latest("city_id, month", "timezone")}) GROUP BY 1) USING (city_id)
LEFT JOIN (
    SELECT city_id, list(struct_pack(link_name, link_url) ORDER BY link_name) AS community_links
    FROM (FROM lookup_maps WHERE map_name = 'community_links' AND link_name IS NOT NULL
          {qualify_latest("city_id, link_name", "row_no")}) GROUP BY 1) USING (city_id)
"""

CITY_INDEX_DOCUMENT_SQL = f"""
SELECT '_index' AS doc_id, coalesce(list(struct_pack(
    city_id, name, country_2_code, coordinates := struct_pack(latitude, longitude)) ORDER BY city_id), []) AS cities
FROM ({_SHOWN_CITIES_SQL})
"""

_FIGURE_LIST = "list(struct_pack(figure_type, year, value, unit) ORDER BY figure_type)"

COUNTRY_DOCUMENTS_SQL = f"""
SELECT country_3_code, geonameid AS country_id, name, population, country_2_code, capital_name, capital_geonameid,
       area_size, total_cities, currency_code, timezone_code, continent_name, list_sort(languages) AS languages,
       prices, indicators, taxes
FROM ({_COUNTRIES_SQL})
LEFT JOIN ({_prices_by_key_sql("country_code", COUNTRY_COSTS_SQL)}) p ON p.country_code = country_3_code
LEFT JOIN (
    SELECT country_code, {_FIGURE_LIST} FILTER (kind = 'indicator') AS indicators,
           {_FIGURE_LIST} FILTER (kind = 'tax') AS taxes
    FROM ({LATEST_COUNTRY_FIGURES_SQL}) GROUP BY 1) f ON f.country_code = country_3_code
"""

PLACE_DOCUMENT_SIZES_SQL = f"""
SELECT collection, doc_id, coalesce(COLUMNS('_count'), 0)
FROM (
    SELECT 'cities', CAST(city_id AS VARCHAR), len(prices), len(weather), len(community_links), 0, 0
    FROM ({CITY_DOCUMENTS_SQL})
    UNION ALL SELECT 'cities', doc_id, 0, 0, 0, 0, len(cities) FROM ({CITY_INDEX_DOCUMENT_SQL})
    UNION ALL SELECT 'countries', country_3_code, len(prices), 0, 0, len(list_concat(indicators, taxes)), 0
    FROM ({COUNTRY_DOCUMENTS_SQL})
) AS sizes(collection, doc_id, price_count, month_count, link_count, figure_count, entry_count)
"""

PLACE_REFRESH_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, DATE '2023-10-11' AS processed_date, count(*) AS row_count FROM ({query})"
    for dataset, query in {
        "city_master": CITY_MASTER_SQL,
        "near_cities": NEAR_CITIES_SQL,
        "city_costs": CITY_COSTS_SQL,
        "country_costs": COUNTRY_COSTS_SQL,
        "country_indicators": COUNTRY_INDICATORS_SQL,
        "country_taxes": COUNTRY_TAXES_SQL,
        "monthly_weather": MONTHLY_WEATHER_SQL,
        "city_tags": CITY_TAGS_SQL,
        "country_tags": COUNTRY_TAGS_SQL,
        "latest_country_figures": LATEST_COUNTRY_FIGURES_SQL,
    }.items()
)
