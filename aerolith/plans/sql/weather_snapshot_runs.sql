-- Distinct snapshot runs with their results as a JSON array and a refusal status.
SELECT
    run_ts,
    location_ids,
    results,
    CAST(n AS BIGINT) AS n,
    CASE WHEN results IS NULL THEN 'malformed' WHEN n <> len(location_ids) THEN 'count_mismatch' END AS status
FROM (
    SELECT
        run_ts,
        location_ids,
        results,
        CASE WHEN results IS NOT NULL THEN json_array_length(results) END AS n
    FROM (
        SELECT DISTINCT
            run_ts,
            location_ids,
            CASE
                WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN CAST(payload AS JSON)
                WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN CAST('[' || payload || ']' AS JSON)
            END AS results
        FROM weather_snapshots
    ) AS parsed
) AS sized
