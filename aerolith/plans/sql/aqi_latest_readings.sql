-- The ten newest readings overall.
SELECT event_id, city, timestamp_utc, timestamp_ist, us_aqi, aqi_category, pm2_5, pm10, source
FROM aqi_fact
ORDER BY timestamp_utc DESC, event_id
LIMIT 10
