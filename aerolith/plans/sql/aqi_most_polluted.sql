-- The five cities with the highest rounded mean AQI.
SELECT
    CAST(row_number() OVER (ORDER BY avg_aqi DESC, city) AS INTEGER) AS rank,
    city, readings, avg_aqi, max_aqi, avg_pm2_5, avg_pm10
FROM (
    SELECT
        city,
        count(*) AS readings,
        round(avg(us_aqi), 2) AS avg_aqi,
        round(max(us_aqi), 2) AS max_aqi,
        round(avg(pm2_5), 2) AS avg_pm2_5,
        round(avg(pm10), 2) AS avg_pm10
    FROM aqi_fact
    GROUP BY city
) AS summary
ORDER BY avg_aqi DESC, city
LIMIT 5
