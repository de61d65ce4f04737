-- Share of each band in a city's readings.
SELECT
    city,
    aqi_category,
    count(*) AS record_count,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM aqi_fact
GROUP BY city, aqi_category
