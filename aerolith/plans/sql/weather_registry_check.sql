-- Registry problems: repeated ids and columns with NULL cells (all eight columns present).
SELECT 'duplicate_id' AS "check", CAST(location_id AS VARCHAR) AS subject, count(*) AS occurrences
FROM weather_sites
GROUP BY location_id
HAVING count(*) > 1
UNION ALL
SELECT 'null_value', subject, occurrences
FROM (
    UNPIVOT (
        SELECT
            count(*) FILTER (WHERE location_id IS NULL) AS location_id,
            count(*) FILTER (WHERE city IS NULL) AS city,
            count(*) FILTER (WHERE district IS NULL) AS district,
            count(*) FILTER (WHERE state IS NULL) AS state,
            count(*) FILTER (WHERE country IS NULL) AS country,
            count(*) FILTER (WHERE latitude IS NULL) AS latitude,
            count(*) FILTER (WHERE longitude IS NULL) AS longitude,
            count(*) FILTER (WHERE timezone IS NULL) AS timezone
        FROM weather_sites
    ) ON COLUMNS(*) INTO NAME subject VALUE occurrences
) AS nulls
WHERE occurrences > 0
