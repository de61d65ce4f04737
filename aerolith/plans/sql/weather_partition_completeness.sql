-- Expected hours per registered site and archive year against manifest and stored counts.
WITH ids AS (
    SELECT DISTINCT location_id FROM weather_sites WHERE location_id IS NOT NULL
),
years AS (
    SELECT CAST(unnest(range(2020, 2027)) AS INTEGER) AS year
),
parts AS (
    SELECT
        ids.location_id,
        years.year,
        CAST(((CASE WHEN years.year = 2026 THEN DATE '2026-08-31' ELSE make_date(years.year, 12, 31) END)
              - make_date(years.year, 1, 1) + 1) * 24 AS INTEGER) AS expected_hours
    FROM ids JOIN years ON TRUE
),
manifest AS (
    SELECT location_id, year, CAST(any_value(record_count) AS BIGINT) AS manifest_count
    FROM series_manifests
    GROUP BY location_id, year
),
latest_backfill AS (
    SELECT
        location_id,
        year,
        CASE WHEN hourly.time IS NOT NULL AND len(hourly.time) > 0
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
             THEN CAST(len(hourly.time) AS BIGINT) END AS stored_count
    FROM weather_series
    WHERE fetch_kind = 'backfill'
    QUALIFY row_number() OVER (PARTITION BY location_id, year ORDER BY fetched_at DESC) = 1
)
SELECT
    p.location_id,
    p.year,
    p.expected_hours,
    m.manifest_count,
    b.stored_count,
    coalesce(m.manifest_count = p.expected_hours AND b.stored_count = p.expected_hours, false) AS complete
FROM parts p
LEFT JOIN manifest m USING (location_id, year)
LEFT JOIN latest_backfill b USING (location_id, year)
