-- Keys and cleaned measures of the Silver build (site text columns left out).
SELECT
    location_id,
    ts AS timestamp,
    CASE WHEN regexp_full_match(trim(temperature_2m), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(temperature_2m) AS DOUBLE) END AS temperature_2m,
    CASE WHEN (CASE WHEN regexp_full_match(trim(relative_humidity_2m), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(relative_humidity_2m) AS DOUBLE) END) BETWEEN 0 AND 100 THEN (CASE WHEN regexp_full_match(trim(relative_humidity_2m), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(relative_humidity_2m) AS DOUBLE) END) END AS relative_humidity_2m,
    CASE WHEN regexp_full_match(trim(dew_point_2m), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(dew_point_2m) AS DOUBLE) END AS dew_point_2m,
    CASE WHEN regexp_full_match(trim(apparent_temperature), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(apparent_temperature) AS DOUBLE) END AS apparent_temperature,
    CASE WHEN (coalesce(CASE WHEN regexp_full_match(trim(precipitation), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(precipitation) AS DOUBLE) END, 0.0)) BETWEEN 0 AND 1000 THEN (coalesce(CASE WHEN regexp_full_match(trim(precipitation), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(precipitation) AS DOUBLE) END, 0.0)) END AS precipitation,
    CASE WHEN (coalesce(CASE WHEN regexp_full_match(trim(rain), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(rain) AS DOUBLE) END, 0.0)) BETWEEN 0 AND 1000 THEN (coalesce(CASE WHEN regexp_full_match(trim(rain), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(rain) AS DOUBLE) END, 0.0)) END AS rain,
    CASE WHEN (coalesce(CASE WHEN regexp_full_match(trim(snowfall), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(snowfall) AS DOUBLE) END, 0.0)) BETWEEN 0 AND 1000 THEN (coalesce(CASE WHEN regexp_full_match(trim(snowfall), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(snowfall) AS DOUBLE) END, 0.0)) END AS snowfall,
    CASE WHEN (CASE WHEN regexp_full_match(trim(weather_code), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(weather_code) AS DOUBLE) END) BETWEEN 0 AND 99 THEN (CASE WHEN regexp_full_match(trim(weather_code), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(weather_code) AS DOUBLE) END) END AS weather_code,
    CASE WHEN (CASE WHEN regexp_full_match(trim(cloud_cover), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(cloud_cover) AS DOUBLE) END) BETWEEN 0 AND 100 THEN (CASE WHEN regexp_full_match(trim(cloud_cover), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(cloud_cover) AS DOUBLE) END) END AS cloud_cover,
    CASE WHEN (CASE WHEN regexp_full_match(trim(surface_pressure), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(surface_pressure) AS DOUBLE) END) BETWEEN 500 AND 1200 THEN (CASE WHEN regexp_full_match(trim(surface_pressure), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(surface_pressure) AS DOUBLE) END) END AS surface_pressure,
    CASE WHEN (CASE WHEN regexp_full_match(trim(wind_speed_10m), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(wind_speed_10m) AS DOUBLE) END) BETWEEN 0 AND 150 THEN (CASE WHEN regexp_full_match(trim(wind_speed_10m), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(wind_speed_10m) AS DOUBLE) END) END AS wind_speed_10m,
    CASE WHEN (CASE WHEN regexp_full_match(trim(wind_direction_10m), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(wind_direction_10m) AS DOUBLE) END) BETWEEN 0 AND 360 THEN (CASE WHEN regexp_full_match(trim(wind_direction_10m), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(wind_direction_10m) AS DOUBLE) END) END AS wind_direction_10m,
    CASE WHEN (CASE WHEN regexp_full_match(trim(wind_gusts_10m), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(wind_gusts_10m) AS DOUBLE) END) BETWEEN 0 AND 200 THEN (CASE WHEN regexp_full_match(trim(wind_gusts_10m), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(wind_gusts_10m) AS DOUBLE) END) END AS wind_gusts_10m,
    CAST(year(ts) AS INTEGER) AS year
FROM (
    SELECT e.*, try_strptime(e.t, '%Y-%m-%dT%H:%M') AS ts
    FROM (
        SELECT location_id, year, fetched_at, i, hourly.time[i] AS t, hourly.temperature_2m[i] AS temperature_2m, hourly.relative_humidity_2m[i] AS relative_humidity_2m, hourly.dew_point_2m[i] AS dew_point_2m, hourly.apparent_temperature[i] AS apparent_temperature, hourly.precipitation[i] AS precipitation, hourly.rain[i] AS rain, hourly.snowfall[i] AS snowfall, hourly.weather_code[i] AS weather_code, hourly.cloud_cover[i] AS cloud_cover, hourly.surface_pressure[i] AS surface_pressure, hourly.wind_speed_10m[i] AS wind_speed_10m, hourly.wind_direction_10m[i] AS wind_direction_10m, hourly.wind_gusts_10m[i] AS wind_gusts_10m
        FROM (
            SELECT d.*, unnest(range(1, len(d.hourly.time) + 1)) AS i
            FROM weather_document_status AS d
            JOIN (SELECT DISTINCT location_id, year FROM series_manifests) AS m USING (location_id, year)
            WHERE d.doc_reason IS NULL
        ) AS positions
    ) AS e
    WHERE regexp_full_match(e.t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
) AS timed
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, ts ORDER BY fetched_at, i) = 1
