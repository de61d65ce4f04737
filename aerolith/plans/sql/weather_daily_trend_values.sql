-- Daily trend per site over on-the-hour facts after the daily run (site text left out).
SELECT
    location_id,
    CAST(timestamp AS DATE) AS date,
    min(temperature_2m) AS min_temperature,
    avg(temperature_2m) AS avg_temperature,
    max(temperature_2m) AS max_temperature,
    sum(precipitation) AS total_precipitation,
    avg(relative_humidity_2m) AS avg_humidity,
    count(*) AS hours
FROM weather_fact_load
WHERE minute(timestamp) = 0 AND location_id IN (SELECT location_id FROM weather_sites)
GROUP BY location_id, CAST(timestamp AS DATE)
