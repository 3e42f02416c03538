"""DuckDB reference queries that compute the expected output of the housing jobs from the raw tables."""

from landfall.plans.places.expected_sql import CITY_MASTER_SQL
from landfall.plans.sql_fragments import (
    distance_km,
    qualify_latest,
    plain_number,
    extract_coordinate,
    trimmed,
    within,
)
from landfall.schemas import FACILITIES, IMAGE_SIZES, PUBLISHED_FACILITIES

_POSTCODE_PREFIXES_SQL = """
SELECT DISTINCT two_digit_postal_code AS prefix, city_id
FROM lookup_maps WHERE map_name = 'cities_to_show' AND city_id IS NOT NULL
"""
_IMAGE_SIZE_STRUCTS = ", ".join(
    f"""CASE WHEN image.sizes.{name} IS NOT NULL THEN struct_pack(
        image_no := CAST(n - 1 AS INT), size_name := '{name}', height := image.sizes.{name}.height,
        width := image.sizes.{name}.width, link := image.sizes.{name}.link) END"""
    for name in sorted(IMAGE_SIZES)
)
_COST_COLUMNS = ", ".join(
    f"{parent}.{name} AS {parent}_{name}"
    for parent in ("costs", "costs_formatted")
    for name in ("price", "deposit", "currency")
)
_IMAGE_AND_LOCATION_COLUMNS = f"""
list_transform(images, lambda image: CASE WHEN image IS NOT NULL
    THEN struct_pack(original_link := image.original_link, categories := image.categories) END) AS images,
coalesce(flatten(list_transform(images, lambda image, n: list_filter([{_IMAGE_SIZE_STRUCTS}], lambda s: s IS NOT NULL))), [])
    AS image_sizes,
location.city AS location_city, location.country AS location_country,
location.country_code AS location_country_code, location.neighborhood AS location_neighborhood,
location.postal_code AS location_postal_code, location.street AS location_street,
location.coordinates.latitude AS location_coordinates_latitude,
location.coordinates.longitude AS location_coordinates_longitude
"""
_ALL_FACILITIES = ", ".join(
    f"struct_pack(name := '{n}', value := facilities.{n}.value)"
    for n in sorted(FACILITIES)
)

CONFORM_NESTED_LISTINGS_SQL = f"""
SELECT row_no, city_id, 'ha' || id AS housing_id, 'nested' AS partner, original_link AS link,
       coalesce('yes' IN (facilities.room_furniture.value, facilities.bedroom_furnished.value), false) AS is_furnished,
       feed_date, title, description, kind_label, type_label, published, updated, feed_rank, minimum_stay_months,
       {_COST_COLUMNS}, {_IMAGE_AND_LOCATION_COLUMNS}, available AS availability, [{_ALL_FACILITIES}] AS facilities
FROM nested_listings JOIN ({_POSTCODE_PREFIXES_SQL}) ON prefix = left(location.postal_code, 2)
WHERE location.country_code = 'ES'
"""

CONFORM_FLAT_LISTINGS_SQL = f"""
SELECT row_no, city_id, 'un' || id AS housing_id, 'flat' AS partner,
       url || '/?mtm_campaign=site&mtm_source=Affiliate' AS link,
       CASE WHEN ad_type IN ('Rooms', 'Beds') THEN 'private room' WHEN ad_type = 'Flats' THEN 'entire place' END
           AS kind_label,
       CAST(round({plain_number("price", "DECIMAL(38, 20)")}, 2) AS VARCHAR) AS formatted_price,
       currency_code AS currency, CAST(0 AS BIGINT) AS feed_rank, picture_urls AS images,
       coalesce(content, '') AS description, ads.* EXCLUDE (row_no, url, content, currency_code, picture_urls)
FROM flat_listings ads JOIN ({_POSTCODE_PREFIXES_SQL}) ON prefix = left(postcode, 2)
WHERE country = 'Spain'
"""

_PUBLISHED_FACILITY_COLUMNS = ", ".join(
    f"list_filter(facilities, lambda f: f.name = '{name}')[1].value AS {name}"
    for name in PUBLISHED_FACILITIES
)
_CARD_COLUMNS = """partner, row_no, city_id, feed_date, housing_id, title, left(description, 250) AS description, link,
kind_label"""

LISTING_DOCUMENTS_SQL = f"""
SELECT {_CARD_COLUMNS}, type_label, is_furnished, published AS created_at, location_neighborhood AS neighborhood,
       {plain_number("location_coordinates_latitude")} AS latitude,
       {plain_number("location_coordinates_longitude")} AS longitude,
       costs_formatted_price AS formatted_price, costs_formatted_currency AS currency, availability,
       {_PUBLISHED_FACILITY_COLUMNS},
       [s.link FOR s IN image_sizes IF s.size_name = 's640x480' AND s.link IS NOT NULL] AS images
FROM ({CONFORM_NESTED_LISTINGS_SQL})
UNION ALL BY NAME
SELECT {_CARD_COLUMNS}, created_at, formatted_price, currency, rooms AS bedrooms,
       CASE WHEN lower({trimmed("is_furnished")}) IN ('true', 'yes', '1') THEN true
            WHEN lower({trimmed("is_furnished")}) IN ('false', 'no', '0') THEN false END AS is_furnished,
       {plain_number("latitude")} AS latitude, {plain_number("longitude")} AS longitude,
       [struct_pack(date_from := availability, date_to := CAST(NULL AS VARCHAR))] AS availability,
       coalesce(list_filter(string_split(images, ';'), lambda piece: piece <> ''), []) AS images
FROM ({CONFORM_FLAT_LISTINGS_SQL})
"""

# End-of-day state of the listing store. A listing is present if it was written after the last feed date on
# which its (city_id, partner) scope had rows but the listing was missing.
LISTING_STATES_SQL = f"""
WITH versions AS (
    FROM ({LISTING_DOCUMENTS_SQL})
    WHERE housing_id IS NOT NULL AND city_id IN (SELECT city_id FROM ({CITY_MASTER_SQL}) WHERE country_3_code = 'ESP')),
absences AS (
    SELECT city_id, housing_id, feed_date
    FROM (SELECT DISTINCT city_id, partner, housing_id FROM versions)
    JOIN (SELECT DISTINCT city_id, partner, feed_date FROM versions) USING (city_id, partner)
    EXCEPT SELECT city_id, housing_id, feed_date FROM versions),
days AS (
    SELECT feed_date AS day FROM nested_listings UNION SELECT feed_date FROM flat_listings
    UNION SELECT feed_date FROM community_events)
SELECT day, city_id, housing_id, partner,
       min(feed_date) OVER (PARTITION BY day, city_id, housing_id) AS first_published, feed_date AS last_written,
       v.* EXCLUDE (partner, row_no, city_id, feed_date, housing_id)
FROM days JOIN versions v ON feed_date <= day AND len(images) > 0
WHERE NOT EXISTS (
    FROM absences a
    WHERE a.city_id = v.city_id AND a.housing_id = v.housing_id AND a.feed_date BETWEEN v.feed_date AND day)
{qualify_latest("day, city_id, housing_id", "feed_date", "row_no")}
"""

PUBLISH_LISTINGS_SQL = f"""
SELECT * EXCLUDE (day) FROM ({LISTING_STATES_SQL})
WHERE day = greatest((SELECT max(feed_date) FROM nested_listings), (SELECT max(feed_date) FROM flat_listings))
"""

LISTING_CHANGE_LOG_SQL = f"""
WITH states AS (
    SELECT day, city_id, housing_id, partner,
           row(*COLUMNS(* EXCLUDE (day, first_published, last_written))) AS document
    FROM ({LISTING_STATES_SQL})),
steps AS (
    SELECT feed_date, lag(feed_date) OVER (ORDER BY feed_date) AS eve
    FROM (SELECT feed_date FROM nested_listings UNION SELECT feed_date FROM flat_listings))
SELECT feed_date, city_id, housing_id, partner,
       CASE WHEN earlier.day IS NULL THEN 'insert' WHEN later.day IS NULL THEN 'delete' ELSE 'update' END AS action
FROM (FROM steps JOIN states ON day = eve) earlier
FULL JOIN (FROM steps JOIN states ON day = feed_date) later USING (feed_date, city_id, housing_id, partner)
WHERE earlier.document IS DISTINCT FROM later.document
"""

LISTING_PRICE_HISTORY_SQL = f"""
WITH days AS (
    SELECT id, feed_date, costs.price AS price_cents, costs.currency, dense_rank() OVER (ORDER BY feed_date) AS n
    FROM nested_listings {qualify_latest("id, feed_date", "row_no")}),
periods AS (
    SELECT id, min(feed_date) AS valid_from, max(feed_date) AS valid_to, price_cents, currency
    FROM (SELECT *, n - row_number() OVER (PARTITION BY id, price_cents, currency ORDER BY n) AS run FROM days)
    GROUP BY id, price_cents, currency, run)
SELECT *, CASE WHEN currency IS NOT DISTINCT FROM lag(currency) OVER history
               THEN price_cents - lag(price_cents) OVER history END AS change_cents,
       valid_to = (SELECT max(feed_date) FROM nested_listings) AS is_current
FROM periods WINDOW history AS (PARTITION BY id ORDER BY valid_from)
"""

_LATEST_LISTINGS_SQL = f"""
SELECT *, {plain_number("formatted_price", "DECIMAL(33, 18)")} AS rent
FROM ({LISTING_DOCUMENTS_SQL}) WHERE housing_id IS NOT NULL {qualify_latest("city_id, housing_id", "feed_date", "row_no")}
"""

CITY_RENT_SUMMARY_SQL = f"""
SELECT city_id, currency, coalesce(kind, 'all') AS kind_label, kind IS NULL AS is_total, count(*) AS listing_count,
       min(price) AS min_rent, median(price) AS median_rent, max(price) AS max_rent,
       avg(CAST(is_furnished AS INT)) AS furnished_share
FROM (SELECT *, coalesce(kind_label, 'unknown') AS kind, {plain_number("formatted_price")} AS price FROM ({_LATEST_LISTINGS_SQL}))
WHERE currency IS NOT NULL AND price > 0
GROUP BY city_id, currency, ROLLUP (kind)
"""

_SAME_HOME_CONDITION = f"""a.city_id = b.city_id AND a.kind_label = b.kind_label AND a.currency = b.currency
AND a.rent > 0 AND b.rent > 0 AND greatest(a.rent, b.rent) <= 1.05 * least(a.rent, b.rent)
AND {within("a", "b", 0.025)}"""

CROSS_FEED_LISTING_MATCHES_SQL = f"""
WITH listings AS ({_LATEST_LISTINGS_SQL})
SELECT a.city_id, a.housing_id AS nested_id, b.housing_id AS flat_id, 1000 * {distance_km("a", "b")} AS distance_m,
       CAST(b.rent - a.rent AS DOUBLE) AS price_gap
FROM listings a JOIN listings b ON a.partner = 'nested' AND b.partner = 'flat' AND {_SAME_HOME_CONDITION}
"""

SAME_HOME_CLUSTERS_SQL = f"""
WITH RECURSIVE listings AS ({_LATEST_LISTINGS_SQL}),
links AS (
    SELECT a.city_id, a.housing_id AS other, b.housing_id AS further FROM listings a JOIN listings b ON {_SAME_HOME_CONDITION}),
reached AS (
    SELECT city_id, housing_id, housing_id AS other FROM listings
    UNION SELECT city_id, housing_id, further FROM reached JOIN links USING (city_id, other))
SELECT r.city_id, r.housing_id, first(other ORDER BY rent, other) AS shown_id, count(*) AS cluster_size
FROM reached r JOIN listings l ON l.city_id = r.city_id AND l.housing_id = other GROUP BY 1, 2
"""

EVENTS_NEAR_LISTINGS_SQL = f"""
WITH venues AS (
    SELECT event_id, {extract_coordinate("coordinates", 1)} AS latitude, {extract_coordinate("coordinates", 2)} AS longitude
    FROM ticketed_events WHERE event_id IS NOT NULL {qualify_latest("event_id", "feed_date", "row_no")})
SELECT city_id, housing_id, count(event_id) AS event_count, first(event_id ORDER BY km, event_id) AS nearest_event_id,
       min(km) FILTER (event_id IS NOT NULL) AS nearest_km
FROM (SELECT city_id, housing_id, event_id, {distance_km("l", "v")} AS km
      FROM ({_LATEST_LISTINGS_SQL}) l LEFT JOIN venues v ON {within("l", "v", 0.5)})
GROUP BY 1, 2
"""


def _parse_iso_date_sql(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^\d{{4}}-\d\d-\d\d$') AS DATE)"


LISTING_AVAILABILITY_BY_MONTH_SQL = f"""
WITH horizon AS (
    SELECT CAST(date_trunc('month', (SELECT max(feed_date) FROM ({LISTING_DOCUMENTS_SQL}))) + to_months(n) AS DATE)
        AS month_start
    FROM range(12) months(n)),
listings AS (
    SELECT city_id, partner, list_transform(availability, lambda a: struct_pack(
        opens := {_parse_iso_date_sql("a.date_from")}, ends := {_parse_iso_date_sql("coalesce(a.date_to, '9999-12-31')")})) AS periods
    FROM ({_LATEST_LISTINGS_SQL}))
SELECT city_id, partner, month_start, count(*) FILTER (len(list_filter(periods, lambda p:
    p.opens <= p.ends AND p.opens <= last_day(month_start) AND p.ends >= month_start)) > 0) AS available_count
FROM listings, horizon GROUP BY 1, 2, 3
"""
