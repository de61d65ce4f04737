-- Per city and one-minute window: readings, mean and peak AQI.
SELECT
    city,
    date_trunc('minute', timestamp_utc) AS window_start,
    date_trunc('minute', timestamp_utc) + INTERVAL 1 MINUTE AS window_end,
    count(*) AS readings,
    avg(us_aqi) AS avg_aqi,
    max(us_aqi) AS max_aqi
FROM aqi_silver
GROUP BY city, date_trunc('minute', timestamp_utc)
