-- Facts rebuilt from archive documents and snapshots alone: the archive's measures count where both have an hour.
-- Ids are left open.
SELECT
    CAST(NULL AS BIGINT) AS weather_id,
    location_id,
    CAST(strftime(timestamp, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(hour(timestamp) AS INTEGER) AS time_key,
    timestamp,
    CASE WHEN in_snapshots THEN 'realtime' ELSE 'historical' END AS data_granularity,
    nullif(temperature_2m, 'nan') AS temperature_2m,
    nullif(relative_humidity_2m, 'nan') AS relative_humidity_2m,
    nullif(dew_point_2m, 'nan') AS dew_point_2m,
    nullif(apparent_temperature, 'nan') AS apparent_temperature,
    nullif(precipitation, 'nan') AS precipitation,
    nullif(rain, 'nan') AS rain,
    nullif(snowfall, 'nan') AS snowfall,
    CAST(trunc(nullif(weather_code, 'nan')) AS INTEGER) AS weather_code,
    nullif(cloud_cover, 'nan') AS cloud_cover,
    nullif(surface_pressure, 'nan') AS surface_pressure,
    nullif(wind_speed_10m, 'nan') AS wind_speed_10m,
    nullif(wind_direction_10m, 'nan') AS wind_direction_10m,
    nullif(wind_gusts_10m, 'nan') AS wind_gusts_10m
FROM (
    SELECT *, bool_or(run_ts IS NOT NULL) OVER by_key AS in_snapshots, row_number() OVER (by_key ORDER BY run_ts DESC NULLS FIRST) AS choice
    FROM (
        SELECT CAST(NULL AS TIMESTAMPTZ) AS run_ts, location_id, timestamp, temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, precipitation, rain, snowfall, weather_code, cloud_cover, surface_pressure, wind_speed_10m, wind_direction_10m, wind_gusts_10m
        FROM weather_silver_measures
        UNION ALL
        SELECT run_ts, location_id, timestamp, temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, precipitation, rain, snowfall, weather_code, cloud_cover, surface_pressure, wind_speed_10m, wind_direction_10m, wind_gusts_10m
        FROM weather_snapshot_silver
    ) AS readings
    WINDOW by_key AS (PARTITION BY location_id, timestamp)
) AS ranked
WHERE choice = 1
