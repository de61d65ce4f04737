-- Hours present against 24 for every day between a site's first and last Silver row.
SELECT
    d.location_id,
    d.date,
    CAST(coalesce(p.n, 0) AS INTEGER) AS hours_present,
    CAST(24 - coalesce(p.n, 0) AS INTEGER) AS hours_missing,
    coalesce(p.n, 0) = 24 AS complete
FROM (
    SELECT location_id, CAST(unnest(generate_series(min(CAST(timestamp AS DATE)), max(CAST(timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS date
    FROM weather_silver_measures
    GROUP BY location_id
) AS d
LEFT JOIN (
    SELECT location_id, CAST(timestamp AS DATE) AS date, count(DISTINCT timestamp) AS n
    FROM weather_silver_measures
    WHERE minute(timestamp) = 0
    GROUP BY ALL
) AS p USING (location_id, date)
