-- Readings of the fact table once events that only ever came late are added, each as it first arrived.
SELECT event_id, timestamp_utc, us_aqi, pm2_5, pm10 FROM aqi_fact
UNION ALL
SELECT event_id, timestamp_utc, us_aqi, pm2_5, pm10
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, "partition", "offset") AS arrival
    FROM aqi_valid_events
    WHERE event_id NOT IN (SELECT event_id FROM aqi_silver)
) AS late
WHERE arrival = 1 AND city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND source IS NOT NULL
