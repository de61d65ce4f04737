-- Snapshot runs refused whole, and results skipped for a missing or bad time.
SELECT run_ts, status AS reason, CAST(NULL AS INTEGER) AS position, CAST(NULL AS BIGINT) AS location_id,
       CAST(n AS INTEGER) AS results
FROM weather_snapshot_runs
WHERE status IS NOT NULL
UNION ALL
SELECT run_ts, 'no_time', position, location_id, CAST(results AS INTEGER)
FROM weather_snapshot_results
WHERE NOT coalesce(regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') AND try_strptime(time_text, '%Y-%m-%dT%H:%M') IS NOT NULL, false)
