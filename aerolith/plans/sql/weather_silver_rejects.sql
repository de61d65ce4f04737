-- Landed documents the Silver build ignores, with the first reason that applies.
SELECT DISTINCT
    d.location_id,
    d.year,
    d.fetched_at,
    d.fetch_kind,
    coalesce(d.doc_reason, CASE WHEN m.location_id IS NULL THEN 'no_manifest' END) AS reason,
    CAST(CASE WHEN d.hourly.time IS NOT NULL THEN len(d.hourly.time) END AS INTEGER) AS positions
FROM weather_document_status AS d
LEFT JOIN (SELECT DISTINCT location_id, year FROM series_manifests) AS m USING (location_id, year)
WHERE d.doc_reason IS NOT NULL OR m.location_id IS NULL
