-- Silver rows of the air-quality stream: valid, not late in arrival order, first arrival
-- per event id, with the AQI band. ingestion_timestamp is left out (processing time).
SELECT
    event_id, city, latitude, longitude, timestamp_utc, timestamp_ist, api_timestamp_utc,
    us_aqi,
    CASE
        WHEN us_aqi <= 50 THEN 'Good'
        WHEN us_aqi <= 100 THEN 'Moderate'
        WHEN us_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
        WHEN us_aqi <= 200 THEN 'Unhealthy'
        WHEN us_aqi <= 300 THEN 'Very Unhealthy'
        ELSE 'Hazardous'
    END AS aqi_category,
    pm2_5, pm10, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, source,
    broker_ts, "partition", "offset", topic
FROM (
    SELECT v.*, row_number() OVER (PARTITION BY v.event_id ORDER BY v.broker_ts, v."partition", v."offset") AS first_arrival
    FROM aqi_valid_events v
    JOIN aqi_prior_max p USING (broker_ts, "partition", "offset")
    WHERE p.max_before IS NULL OR v.timestamp_utc >= p.max_before - INTERVAL 24 HOUR
) AS on_time
WHERE first_arrival = 1
