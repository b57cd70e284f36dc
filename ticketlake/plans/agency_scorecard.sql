-- One row per agency code: volume, backlog, both audits and untrimmed mean days to close.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(created_date AS TIMESTAMP) END AS created, CASE WHEN regexp_full_match(closed_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(closed_date AS TIMESTAMP) END AS closed
    FROM request_store
),
dur AS (
    SELECT *, date_diff('microsecond', created, closed) / 86400000000.0 AS days
    FROM parsed
    
)
SELECT d.agency, a.agency_name,
       COUNT(*) AS total,
       COUNT(*) FILTER (WHERE d.status <> 'Closed') AS not_closed,
       COUNT(*) FILTER (WHERE (d.status = 'Closed' AND d.resolution_action_updated_date IS NULL)
                           OR (d.status <> 'Closed' AND d.resolution_action_updated_date IS NOT NULL)) AS resolution_mismatch,
       COUNT(*) FILTER (WHERE (d.status = 'Closed' AND d.closed_date IS NULL)
                           OR (d.status <> 'Closed' AND d.closed_date IS NOT NULL)) AS closed_date_mismatch,
       COUNT(*) FILTER (WHERE d.days >= 0) AS closed_with_days,
       AVG(d.days) FILTER (WHERE d.days >= 0) AS mean_days_to_close
FROM dur d
LEFT JOIN agency_dim a ON d.agency = a.agency
WHERE d.agency IS NOT NULL
GROUP BY d.agency, a.agency_name
