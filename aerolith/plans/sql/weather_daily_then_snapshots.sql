-- The fact table after the daily run and then the snapshot job (new keys have no id).
SELECT
    f.weather_id,
    coalesce(s.location_id, f.location_id) AS location_id,
    CASE WHEN s.location_id IS NOT NULL
         THEN CAST(year(s.timestamp) * 10000 + month(s.timestamp) * 100 + day(s.timestamp) AS INTEGER)
         ELSE f.date_key END AS date_key,
    CASE WHEN s.location_id IS NOT NULL THEN CAST(hour(s.timestamp) AS INTEGER) ELSE f.time_key END AS time_key,
    coalesce(s.timestamp, f.timestamp) AS timestamp,
    CASE
        WHEN f.location_id IS NULL THEN 'realtime'
        WHEN s.location_id IS NOT NULL THEN 'realtime'
        ELSE f.data_granularity
    END AS data_granularity,
    CASE WHEN s.location_id IS NOT NULL THEN (CASE WHEN isnan(s.temperature_2m) THEN NULL ELSE s.temperature_2m END) ELSE f.temperature_2m END AS temperature_2m,
    CASE WHEN s.location_id IS NOT NULL THEN (CASE WHEN isnan(s.relative_humidity_2m) THEN NULL ELSE s.relative_humidity_2m END) ELSE f.relative_humidity_2m END AS relative_humidity_2m,
    CASE WHEN s.location_id IS NOT NULL THEN (CASE WHEN isnan(s.dew_point_2m) THEN NULL ELSE s.dew_point_2m END) ELSE f.dew_point_2m END AS dew_point_2m,
    CASE WHEN s.location_id IS NOT NULL THEN (CASE WHEN isnan(s.apparent_temperature) THEN NULL ELSE s.apparent_temperature END) ELSE f.apparent_temperature END AS apparent_temperature,
    CASE WHEN s.location_id IS NOT NULL THEN (CASE WHEN isnan(s.precipitation) THEN NULL ELSE s.precipitation END) ELSE f.precipitation END AS precipitation,
    CASE WHEN s.location_id IS NOT NULL THEN (CASE WHEN isnan(s.rain) THEN NULL ELSE s.rain END) ELSE f.rain END AS rain,
    CASE WHEN s.location_id IS NOT NULL THEN (CASE WHEN isnan(s.snowfall) THEN NULL ELSE s.snowfall END) ELSE f.snowfall END AS snowfall,
    CASE WHEN s.location_id IS NOT NULL THEN CAST(trunc(CASE WHEN isnan(s.weather_code) THEN NULL ELSE s.weather_code END) AS INTEGER) ELSE f.weather_code END AS weather_code,
    CASE WHEN s.location_id IS NOT NULL THEN (CASE WHEN isnan(s.cloud_cover) THEN NULL ELSE s.cloud_cover END) ELSE f.cloud_cover END AS cloud_cover,
    CASE WHEN s.location_id IS NOT NULL THEN (CASE WHEN isnan(s.surface_pressure) THEN NULL ELSE s.surface_pressure END) ELSE f.surface_pressure END AS surface_pressure,
    CASE WHEN s.location_id IS NOT NULL THEN (CASE WHEN isnan(s.wind_speed_10m) THEN NULL ELSE s.wind_speed_10m END) ELSE f.wind_speed_10m END AS wind_speed_10m,
    CASE WHEN s.location_id IS NOT NULL THEN (CASE WHEN isnan(s.wind_direction_10m) THEN NULL ELSE s.wind_direction_10m END) ELSE f.wind_direction_10m END AS wind_direction_10m,
    CASE WHEN s.location_id IS NOT NULL THEN (CASE WHEN isnan(s.wind_gusts_10m) THEN NULL ELSE s.wind_gusts_10m END) ELSE f.wind_gusts_10m END AS wind_gusts_10m
FROM weather_fact_load AS f
FULL OUTER JOIN (SELECT * FROM weather_snapshot_silver QUALIFY row_number() OVER (PARTITION BY location_id, timestamp ORDER BY run_ts DESC) = 1) AS s
    ON f.location_id = s.location_id AND f.timestamp = s.timestamp
