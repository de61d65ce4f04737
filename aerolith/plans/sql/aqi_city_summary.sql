-- Per-city readings, rounded mean and peak AQI and mean particulates.
SELECT
    city,
    count(*) AS readings,
    round(avg(us_aqi), 2) AS avg_aqi,
    round(max(us_aqi), 2) AS max_aqi,
    round(avg(pm2_5), 2) AS avg_pm2_5,
    round(avg(pm10), 2) AS avg_pm10
FROM aqi_fact
GROUP BY city
ORDER BY avg_aqi DESC
