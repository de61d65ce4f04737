-- Total fact rows and NULL counts of keys and AQI (keys are never NULL by construction).
SELECT
    count(*) AS total_records,
    sum(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS null_event_id,
    sum(CASE WHEN city IS NULL OR latitude IS NULL OR longitude IS NULL THEN 1 ELSE 0 END) AS null_location_key,
    sum(CASE WHEN timestamp_utc IS NULL THEN 1 ELSE 0 END) AS null_date_key,
    sum(CASE WHEN source IS NULL THEN 1 ELSE 0 END) AS null_source_key,
    sum(CASE WHEN us_aqi IS NULL THEN 1 ELSE 0 END) AS null_us_aqi
FROM aqi_fact
