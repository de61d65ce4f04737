-- Poll responses refused whole, and incomplete readings of accepted polls.
WITH stations AS (
    SELECT count(*) AS n FROM aqi_stations
),
polls AS (
    SELECT
        polled_at,
        payload,
        CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN CAST(json_array_length(payload) AS BIGINT) END AS len
    FROM aqi_polls
),
refused AS (
    SELECT
        polled_at,
        CASE WHEN len IS NULL THEN 'malformed' ELSE 'count_mismatch' END AS reason,
        CAST(NULL AS INTEGER) AS station_no,
        CAST(NULL AS VARCHAR) AS missing
    FROM polls JOIN stations ON TRUE
    WHERE len IS NULL OR len <> stations.n
),
results AS (
    SELECT polls.polled_at, i, json_extract(polls.payload, '$[' || i || '].current') AS cur
    FROM polls JOIN stations ON polls.len = stations.n,
    LATERAL (SELECT unnest(range(CAST(polls.len AS BIGINT))) AS i) AS r
),
readings AS (
    SELECT
        polled_at,
        CAST(i AS INTEGER) AS station_no,
        concat_ws(',',
            CASE WHEN coalesce(json_type(json_extract(cur, '$.us_aqi')), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'us_aqi' END,
            CASE WHEN coalesce(json_type(json_extract(cur, '$.pm2_5')), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'pm2_5' END,
            CASE WHEN coalesce(json_type(json_extract(cur, '$.pm10')), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'pm10' END,
            CASE WHEN coalesce(json_type(json_extract(cur, '$.carbon_monoxide')), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'carbon_monoxide' END,
            CASE WHEN coalesce(json_type(json_extract(cur, '$.nitrogen_dioxide')), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'nitrogen_dioxide' END,
            CASE WHEN coalesce(json_type(json_extract(cur, '$.sulphur_dioxide')), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'sulphur_dioxide' END,
            CASE WHEN coalesce(json_type(json_extract(cur, '$.ozone')), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'ozone' END
        ) AS missing
    FROM results
)
SELECT * FROM refused
UNION ALL
SELECT polled_at, 'incomplete' AS reason, station_no, missing FROM readings WHERE missing <> ''
