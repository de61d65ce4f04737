-- Mean temperature by month and period of day over on-the-hour facts after the daily run.
SELECT
    CAST(month(timestamp) AS INTEGER) AS month,
    CASE
        WHEN hour(timestamp) BETWEEN 5 AND 11 THEN 'Morning'
        WHEN hour(timestamp) BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN hour(timestamp) BETWEEN 17 AND 20 THEN 'Evening'
        ELSE 'Night'
    END AS day_period,
    avg(temperature_2m) AS avg_temperature,
    count(temperature_2m) AS readings,
    count(DISTINCT CASE WHEN temperature_2m IS NOT NULL THEN location_id END) AS sites
FROM weather_fact_load
WHERE minute(timestamp) = 0 AND location_id IN (SELECT location_id FROM weather_sites)
GROUP BY ALL
