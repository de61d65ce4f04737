-- Latest parseable stored hour per raw partition with an accepted document.
WITH accepted AS (
    SELECT location_id, year, hourly
    FROM weather_series
    WHERE hourly.time IS NOT NULL AND len(hourly.time) > 0
        AND hourly.temperature_2m IS NOT NULL AND len(hourly.temperature_2m) = len(hourly.time)
        AND hourly.relative_humidity_2m IS NOT NULL AND len(hourly.relative_humidity_2m) = len(hourly.time)
        AND hourly.dew_point_2m IS NOT NULL AND len(hourly.dew_point_2m) = len(hourly.time)
        AND hourly.apparent_temperature IS NOT NULL AND len(hourly.apparent_temperature) = len(hourly.time)
        AND hourly.precipitation IS NOT NULL AND len(hourly.precipitation) = len(hourly.time)
        AND hourly.rain IS NOT NULL AND len(hourly.rain) = len(hourly.time)
        AND hourly.snowfall IS NOT NULL AND len(hourly.snowfall) = len(hourly.time)
        AND hourly.weather_code IS NOT NULL AND len(hourly.weather_code) = len(hourly.time)
        AND hourly.cloud_cover IS NOT NULL AND len(hourly.cloud_cover) = len(hourly.time)
        AND hourly.surface_pressure IS NOT NULL AND len(hourly.surface_pressure) = len(hourly.time)
        AND hourly.wind_speed_10m IS NOT NULL AND len(hourly.wind_speed_10m) = len(hourly.time)
        AND hourly.wind_direction_10m IS NOT NULL AND len(hourly.wind_direction_10m) = len(hourly.time)
        AND hourly.wind_gusts_10m IS NOT NULL AND len(hourly.wind_gusts_10m) = len(hourly.time)
),
times AS (
    SELECT location_id, year, unnest(hourly.time) AS t FROM accepted
),
parsed AS (
    SELECT
        location_id,
        year,
        CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
             THEN try_strptime(t, '%Y-%m-%dT%H:%M') END AS ts
    FROM times
)
SELECT
    location_id,
    year,
    max(ts) AS latest_time,
    CAST(max(ts) AS DATE) + 1 AS next_start
FROM parsed
GROUP BY location_id, year
