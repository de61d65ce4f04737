-- Wind per site and compass sector over on-the-hour facts after the daily run.
SELECT
    location_id,
    ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][CAST(floor(((wind_direction_10m + 22.5) % 360 + 360) % 360 / 45) AS INTEGER) + 1] AS sector,
    count(*) AS readings,
    avg(wind_speed_10m) AS avg_speed,
    max(wind_gusts_10m) AS max_gust
FROM weather_fact_load
WHERE minute(timestamp) = 0 AND wind_direction_10m IS NOT NULL AND location_id IN (SELECT location_id FROM weather_sites)
GROUP BY ALL
