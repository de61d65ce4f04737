-- Each city's newest reading; ties go to the smaller event id.
SELECT city, event_id, timestamp_utc, us_aqi, aqi_category, pm2_5, pm10
FROM aqi_fact
QUALIFY row_number() OVER (PARTITION BY city ORDER BY timestamp_utc DESC, event_id) = 1
