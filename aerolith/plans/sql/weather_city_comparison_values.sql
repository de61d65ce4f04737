-- Whole-record comparison per site (site text left out).
SELECT
    f.location_id,
    s.latitude,
    s.longitude,
    avg(temperature_2m) AS avg_temperature,
    min(temperature_2m) AS min_temperature,
    max(temperature_2m) AS max_temperature,
    sum(precipitation) AS total_precipitation,
    avg(relative_humidity_2m) AS avg_humidity,
    count(*) AS hours
FROM weather_fact_load AS f
JOIN weather_sites AS s USING (location_id)
WHERE minute(f.timestamp) = 0
GROUP BY f.location_id, s.latitude, s.longitude
