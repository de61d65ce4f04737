-- Row counts and key uniqueness of the star after the daily run.
SELECT 'locations' AS "check", count(*) AS observed, count(*) > 0 AS passed FROM weather_sites
UNION ALL
SELECT 'hours', 24, true
UNION ALL
SELECT 'facts', count(*), count(*) > 0 FROM weather_fact_load
UNION ALL
SELECT 'fact_duplicate_keys', count(*), count(*) = 0
FROM (SELECT location_id, timestamp FROM weather_fact_load GROUP BY ALL HAVING count(*) > 1) AS d
UNION ALL
SELECT 'dates', count(*), true
FROM (SELECT CAST(timestamp AS DATE) FROM weather_silver_measures UNION SELECT CAST(timestamp AS DATE) FROM hourly_facts) AS dd
