-- Snapshot Silver rows: the first result per run, site and time, with registry columns.
SELECT
    s.run_ts,
    s.location_id,
    w.city, w.district, w.state, w.country, w.latitude, w.longitude, w.timezone,
    s.ts AS timestamp,
    'realtime' AS data_granularity,
    TRY_CAST(json_extract(cur, '$.temperature_2m') AS DOUBLE) AS temperature_2m, TRY_CAST(json_extract(cur, '$.relative_humidity_2m') AS DOUBLE) AS relative_humidity_2m, TRY_CAST(json_extract(cur, '$.dew_point_2m') AS DOUBLE) AS dew_point_2m, TRY_CAST(json_extract(cur, '$.apparent_temperature') AS DOUBLE) AS apparent_temperature, TRY_CAST(json_extract(cur, '$.precipitation') AS DOUBLE) AS precipitation, TRY_CAST(json_extract(cur, '$.rain') AS DOUBLE) AS rain, TRY_CAST(json_extract(cur, '$.snowfall') AS DOUBLE) AS snowfall, TRY_CAST(json_extract(cur, '$.weather_code') AS DOUBLE) AS weather_code, TRY_CAST(json_extract(cur, '$.cloud_cover') AS DOUBLE) AS cloud_cover, TRY_CAST(json_extract(cur, '$.surface_pressure') AS DOUBLE) AS surface_pressure, TRY_CAST(json_extract(cur, '$.wind_speed_10m') AS DOUBLE) AS wind_speed_10m, TRY_CAST(json_extract(cur, '$.wind_direction_10m') AS DOUBLE) AS wind_direction_10m, TRY_CAST(json_extract(cur, '$.wind_gusts_10m') AS DOUBLE) AS wind_gusts_10m
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(time_text, '%Y-%m-%dT%H:%M') END AS ts
    FROM weather_snapshot_results
) AS s
LEFT JOIN (SELECT DISTINCT ON (location_id) * FROM weather_sites ORDER BY location_id) AS w USING (location_id)
WHERE s.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.run_ts, s.location_id, s.ts ORDER BY s.position) = 1
