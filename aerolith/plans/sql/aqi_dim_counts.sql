-- Row counts of the three dimensions.
SELECT 'dim_location' AS table_name, count(*) AS record_count
FROM (SELECT DISTINCT city, latitude, longitude FROM aqi_silver WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) AS l
UNION ALL
SELECT 'dim_date', count(DISTINCT CAST(timestamp_utc AS DATE)) FROM aqi_silver
UNION ALL
SELECT 'dim_source', count(DISTINCT source) FROM aqi_silver
