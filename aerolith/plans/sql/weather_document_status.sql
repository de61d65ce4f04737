-- Per landed document: why it cannot be used ('no_time', 'ragged'), NULL when accepted.
SELECT
    *,
    CASE
        WHEN hourly.time IS NULL OR len(hourly.time) = 0 THEN 'no_time'
        WHEN hourly.temperature_2m IS NULL OR len(hourly.temperature_2m) <> len(hourly.time) OR hourly.relative_humidity_2m IS NULL OR len(hourly.relative_humidity_2m) <> len(hourly.time) OR hourly.dew_point_2m IS NULL OR len(hourly.dew_point_2m) <> len(hourly.time) OR hourly.apparent_temperature IS NULL OR len(hourly.apparent_temperature) <> len(hourly.time) OR hourly.precipitation IS NULL OR len(hourly.precipitation) <> len(hourly.time) OR hourly.rain IS NULL OR len(hourly.rain) <> len(hourly.time) OR hourly.snowfall IS NULL OR len(hourly.snowfall) <> len(hourly.time) OR hourly.weather_code IS NULL OR len(hourly.weather_code) <> len(hourly.time) OR hourly.cloud_cover IS NULL OR len(hourly.cloud_cover) <> len(hourly.time) OR hourly.surface_pressure IS NULL OR len(hourly.surface_pressure) <> len(hourly.time) OR hourly.wind_speed_10m IS NULL OR len(hourly.wind_speed_10m) <> len(hourly.time) OR hourly.wind_direction_10m IS NULL OR len(hourly.wind_direction_10m) <> len(hourly.time) OR hourly.wind_gusts_10m IS NULL OR len(hourly.wind_gusts_10m) <> len(hourly.time) THEN 'ragged'
    END AS doc_reason
FROM weather_series
