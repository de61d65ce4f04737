-- Fetch plan per registered site and archive year (as of 2026-09-01).
SELECT location_id, year, action, start_date, end_date
FROM (
    SELECT
        p.location_id,
        p.year,
        CASE WHEN p.year <> 2026 OR mk.mark IS NULL THEN 'full' ELSE 'increment' END AS action,
        CASE WHEN p.year <> 2026 OR mk.mark IS NULL THEN make_date(p.year, 1, 1)
             ELSE CAST(mk.mark AS DATE) + 1 END AS start_date,
        CASE WHEN p.year <> 2026 OR mk.mark IS NULL
             THEN (CASE WHEN p.year = 2026 THEN DATE '2026-08-31' ELSE make_date(p.year, 12, 31) END)
             ELSE least(DATE '2026-09-01' - 1, DATE '2026-08-31') END AS end_date
    FROM weather_partition_completeness AS p
    LEFT JOIN (
        SELECT location_id, year, max(ts) AS mark
        FROM (
            SELECT location_id, year,
                   CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M') END AS ts
            FROM (SELECT location_id, year, unnest(hourly.time) AS t FROM weather_document_status WHERE doc_reason IS NULL) AS u
        ) AS parsed
        GROUP BY location_id, year
    ) AS mk USING (location_id, year)
    WHERE NOT p.complete
) AS plan
WHERE start_date <= end_date
