-- Valid rows dropped as more than 24 hours behind earlier arrivals.
SELECT DISTINCT
    v.topic, v."partition", v."offset", v.event_id, v.timestamp_utc, v.broker_ts,
    p.max_before - INTERVAL 24 HOUR AS watermark
FROM aqi_valid_events v
JOIN aqi_prior_max p USING (broker_ts, "partition", "offset")
WHERE v.timestamp_utc < p.max_before - INTERVAL 24 HOUR
