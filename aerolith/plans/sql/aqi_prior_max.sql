-- Largest event time among valid rows that arrived strictly earlier, per arrival key.
SELECT
    broker_ts, "partition", "offset",
    max(arrival_max) OVER (
        ORDER BY broker_ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS max_before
FROM (
    SELECT broker_ts, "partition", "offset", max(timestamp_utc) AS arrival_max
    FROM aqi_valid_events
    GROUP BY broker_ts, "partition", "offset"
) AS arrivals
