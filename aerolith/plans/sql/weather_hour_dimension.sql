-- The 24 rows of the hour-of-day dimension.
SELECT
    CAST(h AS INTEGER) AS time_key,
    CAST(h AS INTEGER) AS hour,
    0 AS minute,
    CAST(CASE WHEN h % 12 = 0 THEN 12 ELSE h % 12 END AS INTEGER) AS hour_12,
    CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm,
    CAST(CASE WHEN h % 12 = 0 THEN 12 ELSE h % 12 END AS VARCHAR) || ':00 ' || CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS time_label,
    CASE
        WHEN h BETWEEN 5 AND 11 THEN 'Morning'
        WHEN h BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN h BETWEEN 17 AND 20 THEN 'Evening'
        ELSE 'Night'
    END AS day_period
FROM (SELECT unnest(range(24)) AS h) AS hours
