-- Per city and UTC date: readings, means, peak and the band of the peak.
SELECT
    city,
    CAST(timestamp_utc AS DATE) AS date,
    count(*) AS readings,
    avg(us_aqi) AS avg_aqi,
    max(us_aqi) AS max_aqi,
    avg(pm2_5) AS avg_pm2_5,
    avg(pm10) AS avg_pm10,
    arg_max(aqi_category, us_aqi) AS worst_category
FROM aqi_fact
GROUP BY city, CAST(timestamp_utc AS DATE)
