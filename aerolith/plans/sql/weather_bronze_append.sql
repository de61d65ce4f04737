-- Each raw partition's documents folded into one series; earlier fetches win.
SELECT
    location_id,
    year,
    list(t ORDER BY t) AS time,
    list(temperature_2m ORDER BY t) AS temperature_2m, list(relative_humidity_2m ORDER BY t) AS relative_humidity_2m, list(dew_point_2m ORDER BY t) AS dew_point_2m, list(apparent_temperature ORDER BY t) AS apparent_temperature, list(precipitation ORDER BY t) AS precipitation, list(rain ORDER BY t) AS rain, list(snowfall ORDER BY t) AS snowfall, list(weather_code ORDER BY t) AS weather_code, list(cloud_cover ORDER BY t) AS cloud_cover, list(surface_pressure ORDER BY t) AS surface_pressure, list(wind_speed_10m ORDER BY t) AS wind_speed_10m, list(wind_direction_10m ORDER BY t) AS wind_direction_10m, list(wind_gusts_10m ORDER BY t) AS wind_gusts_10m,
    CAST(count(*) AS BIGINT) AS record_count,
    min(t) AS first_time,
    max(t) AS last_time
FROM (
    SELECT *
    FROM (
        SELECT location_id, year, fetched_at, i, hourly.time[i] AS t, hourly.temperature_2m[i] AS temperature_2m, hourly.relative_humidity_2m[i] AS relative_humidity_2m, hourly.dew_point_2m[i] AS dew_point_2m, hourly.apparent_temperature[i] AS apparent_temperature, hourly.precipitation[i] AS precipitation, hourly.rain[i] AS rain, hourly.snowfall[i] AS snowfall, hourly.weather_code[i] AS weather_code, hourly.cloud_cover[i] AS cloud_cover, hourly.surface_pressure[i] AS surface_pressure, hourly.wind_speed_10m[i] AS wind_speed_10m, hourly.wind_direction_10m[i] AS wind_direction_10m, hourly.wind_gusts_10m[i] AS wind_gusts_10m
        FROM (
            SELECT *, unnest(range(1, len(hourly.time) + 1)) AS i
            FROM weather_document_status
            WHERE doc_reason IS NULL
        ) AS positions
    ) AS entries
    WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') AND try_strptime(t, '%Y-%m-%dT%H:%M') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, year, t ORDER BY fetched_at, i) = 1
) AS kept
GROUP BY location_id, year
