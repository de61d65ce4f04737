-- Runs of absent hours between each site's first and last on-the-hour Silver row.
SELECT
    location_id,
    prev + INTERVAL 1 HOUR AS gap_start,
    timestamp - INTERVAL 1 HOUR AS gap_end,
    CAST(date_diff('hour', prev, timestamp) - 1 AS BIGINT) AS missing_hours
FROM (
    SELECT location_id, timestamp, lag(timestamp) OVER (PARTITION BY location_id ORDER BY timestamp) AS prev
    FROM weather_silver_measures
    WHERE minute(timestamp) = 0
) AS steps
WHERE prev IS NOT NULL AND date_diff('hour', prev, timestamp) > 1
