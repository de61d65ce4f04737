-- Per station: events up to the newest Silver time, the last one, minutes of silence.
SELECT
    s.station_no,
    s.city,
    count(e.event_id) AS events,
    max(e.timestamp_utc) AS last_event,
    CAST(floor(epoch_us((SELECT max(timestamp_utc) FROM aqi_silver) - max(e.timestamp_utc)) / 60000000) AS BIGINT) AS minutes_silent
FROM aqi_stations s
LEFT JOIN aqi_silver e
    ON e.city = s.city AND e.latitude = s.latitude AND e.longitude = s.longitude
   AND e.timestamp_utc <= (SELECT max(timestamp_utc) FROM aqi_silver)
GROUP BY s.station_no, s.city
