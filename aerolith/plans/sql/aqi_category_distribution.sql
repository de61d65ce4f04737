-- Readings per AQI band with rounded means.
SELECT
    aqi_category,
    count(*) AS record_count,
    round(avg(us_aqi), 2) AS avg_aqi,
    round(avg(pm2_5), 2) AS avg_pm2_5,
    round(avg(pm10), 2) AS avg_pm10
FROM aqi_fact
GROUP BY aqi_category
ORDER BY record_count DESC
