-- Row counts of Bronze, Silver and the fact table.
SELECT 'Bronze' AS layer, count(*) AS record_count FROM aqi_messages
UNION ALL
SELECT 'Silver', count(*) FROM aqi_silver
UNION ALL
SELECT 'Gold Fact', count(*) FROM aqi_fact
