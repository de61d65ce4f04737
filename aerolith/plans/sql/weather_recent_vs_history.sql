-- Latest realtime reading per site beside its historical means, after both jobs.
SELECT
    r.location_id,
    r.timestamp AS latest_timestamp,
    r.temperature_2m AS latest_temperature,
    r.relative_humidity_2m AS latest_humidity,
    h.hist_avg_temperature,
    h.hist_avg_humidity,
    r.temperature_2m - h.hist_avg_temperature AS temperature_delta
FROM (
    SELECT * FROM weather_daily_then_snapshots WHERE data_granularity = 'realtime'
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY timestamp DESC) = 1
) AS r
LEFT JOIN (
    SELECT location_id, avg(temperature_2m) AS hist_avg_temperature, avg(relative_humidity_2m) AS hist_avg_humidity
    FROM weather_daily_then_snapshots
    WHERE data_granularity = 'historical'
    GROUP BY location_id
) AS h USING (location_id)
