"""Expected results of the weather backlog, as DuckDB SQL. The decoding jobs are checked against plain Python."""

from landfall.plans.places.expected_sql import CITY_MASTER_SQL

WEATHER_FETCH_BACKLOG_SQL = f"""
WITH found AS (
    SELECT *, CAST(city_id IN (SELECT city_id FROM daily_weather) AS INT) AS daily,
           CAST(city_id IN (SELECT city_id FROM hourly_readings WHERE series = 'hourly_weather') AS INT) AS hourly,
           CAST(city_id IN (SELECT city_id FROM hourly_readings WHERE series = 'air_quality') AS INT) AS air
    FROM ({CITY_MASTER_SQL})),
workloads AS (
    SELECT *, 'weather' AS workload, daily + hourly AS outputs_present, 2 AS wanted, '/v1/archive' AS path FROM found
    UNION ALL SELECT *, 'air_quality', air, 1, '/v1/air-quality' FROM found)
SELECT city_id, workload, outputs_present,
       CASE outputs_present WHEN wanted THEN 'done' WHEN 0 THEN 'pending' ELSE 'partial' END AS status,
       CASE WHEN outputs_present = 0 THEN path END AS request_path, latitude, longitude
FROM workloads
"""
