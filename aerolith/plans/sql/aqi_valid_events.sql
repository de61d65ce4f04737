-- Bronze rows parsed from the topic, keeping only valid events.
SELECT * FROM (
    SELECT
        topic, "partition", "offset", broker_ts,
        json_extract_string(j, '$.event_id') AS event_id,
        json_extract_string(j, '$.city') AS city,
        TRY_CAST(json_extract_string(j, '$.timestamp_utc') AS TIMESTAMPTZ) AS timestamp_utc,
        TRY_CAST(json_extract_string(j, '$.timestamp_ist') AS TIMESTAMPTZ) AS timestamp_ist,
        CASE
            WHEN regexp_full_match(json_extract_string(j, '$.api_timestamp_utc'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(json_extract_string(j, '$.api_timestamp_utc') || ':00+00:00' AS TIMESTAMPTZ)
            ELSE TRY_CAST(json_extract_string(j, '$.api_timestamp_utc') AS TIMESTAMPTZ)
        END AS api_timestamp_utc,
        TRY_CAST(json_extract(j, '$.latitude') AS DOUBLE) AS latitude,
        TRY_CAST(json_extract(j, '$.longitude') AS DOUBLE) AS longitude,
        TRY_CAST(json_extract(j, '$.us_aqi') AS DOUBLE) AS us_aqi,
        TRY_CAST(json_extract(j, '$.pm2_5') AS DOUBLE) AS pm2_5,
        TRY_CAST(json_extract(j, '$.pm10') AS DOUBLE) AS pm10,
        TRY_CAST(json_extract(j, '$.carbon_monoxide') AS DOUBLE) AS carbon_monoxide,
        TRY_CAST(json_extract(j, '$.nitrogen_dioxide') AS DOUBLE) AS nitrogen_dioxide,
        TRY_CAST(json_extract(j, '$.sulphur_dioxide') AS DOUBLE) AS sulphur_dioxide,
        TRY_CAST(json_extract(j, '$.ozone') AS DOUBLE) AS ozone,
        json_extract_string(j, '$.source') AS source
    FROM (
        SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j
        FROM aqi_messages
    ) AS m
) AS e
WHERE event_id IS NOT NULL AND city IS NOT NULL AND timestamp_utc IS NOT NULL
  AND us_aqi IS NOT NULL AND NOT isnan(us_aqi) AND us_aqi >= 0
  AND pm2_5 IS NOT NULL AND NOT isnan(pm2_5) AND pm2_5 >= 0
  AND pm10 IS NOT NULL AND NOT isnan(pm10) AND pm10 >= 0
