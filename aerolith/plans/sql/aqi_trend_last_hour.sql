-- Per city and minute over the hour up to the newest fact.
SELECT
    city,
    date_trunc('minute', timestamp_utc) AS minute,
    count(*) AS readings,
    avg(us_aqi) AS avg_aqi
FROM aqi_fact
WHERE timestamp_utc > (SELECT max(timestamp_utc) FROM aqi_fact) - INTERVAL 1 HOUR
  AND timestamp_utc <= (SELECT max(timestamp_utc) FROM aqi_fact)
GROUP BY city, date_trunc('minute', timestamp_utc)
