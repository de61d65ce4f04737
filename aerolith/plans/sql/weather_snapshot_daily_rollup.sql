-- Per site and local date of snapshot readings: runs, readings and temperature range.
SELECT
    location_id,
    CAST(timestamp AS DATE) AS date,
    count(DISTINCT run_ts) AS runs,
    count(*) AS readings,
    min(temperature_2m) AS min_temperature,
    avg(temperature_2m) AS avg_temperature,
    max(temperature_2m) AS max_temperature
FROM weather_snapshot_silver
GROUP BY location_id, CAST(timestamp AS DATE)
