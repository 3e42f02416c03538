"""DuckDB reference query that computes the expected daily workflow report from the raw tables."""

from landfall.plans.housing.expected_sql import (
    LISTING_DOCUMENTS_SQL,
    LISTING_STATES_SQL,
)

DAILY_FEED_RUN_SQL = f"""
WITH delivered AS (
    SELECT feed_date, 'nested' AS partner FROM nested_listings
    UNION ALL SELECT feed_date, 'flat' FROM flat_listings
    UNION ALL SELECT feed_date, 'community' FROM community_events),
calendar AS (SELECT DISTINCT feed_date AS day FROM delivered),
conformed AS (
    SELECT feed_date, partner FROM ({LISTING_DOCUMENTS_SQL})
    UNION ALL SELECT feed_date, 'community' FROM community_events),
held AS (
    SELECT day AS feed_date, partner FROM ({LISTING_STATES_SQL})
    UNION ALL SELECT day, 'community' FROM (
        SELECT DISTINCT day, event_id FROM calendar, community_events
        WHERE feed_date = (SELECT max(feed_date) FROM community_events WHERE feed_date <= day)))
SELECT day AS feed_date, name AS partner,
       (SELECT count(*) FROM delivered t WHERE t.feed_date = day AND t.partner = name) AS rows_read,
       (SELECT count(*) FROM conformed t WHERE t.feed_date = day AND t.partner = name) AS rows_conformed,
       (SELECT count(*) FROM held t WHERE t.feed_date = day AND t.partner = name) AS documents_stored
FROM calendar, (VALUES ('nested'), ('flat'), ('community')) partners(name)
"""
