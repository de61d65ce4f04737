-- Headline figures over every fact row.
SELECT
    count(*) AS readings,
    avg(us_aqi) AS avg_aqi,
    max(us_aqi) AS max_aqi,
    avg(pm2_5) AS avg_pm2_5,
    avg(pm10) AS avg_pm10
FROM aqi_fact
