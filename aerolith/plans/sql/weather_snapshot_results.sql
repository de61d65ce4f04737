-- Results of usable snapshot runs, matched to requested sites by position.
SELECT
    r.run_ts,
    CAST(i - 1 AS INTEGER) AS position,
    r.location_ids[i] AS location_id,
    json_extract(r.results, '$[' || (i - 1) || '].current') AS cur,
    json_extract_string(r.results, '$[' || (i - 1) || '].current.time') AS time_text,
    r.n AS results
FROM (
    SELECT *, unnest(range(1, n + 1)) AS i
    FROM weather_snapshot_runs
    WHERE status IS NULL
) AS r
