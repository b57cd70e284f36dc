-- Requests opened, closed and still open per agency name and day.
WITH parsed AS (
    SELECT agency, status, CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(created_date AS TIMESTAMP) END AS created, CASE WHEN regexp_full_match(closed_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(closed_date AS TIMESTAMP) END AS closed
    FROM request_store
),
valid AS (
    SELECT d.agency_name, p.created, p.closed
    FROM parsed p LEFT JOIN agency_dim d ON p.agency = d.agency
    WHERE p.created IS NOT NULL
      AND (p.closed IS NULL OR p.closed >= p.created)
      AND NOT (p.closed IS NULL AND p.status IS NOT DISTINCT FROM 'Closed')
),
events AS (
    SELECT agency_name, CAST(created AS DATE) AS day, 1 AS o, 0 AS c FROM valid
    UNION ALL
    SELECT agency_name, CAST(closed AS DATE), 0, 1 FROM valid WHERE closed IS NOT NULL
),
days AS (
    SELECT agency_name, day, CAST(SUM(o) AS BIGINT) AS opened, CAST(SUM(c) AS BIGINT) AS closed FROM events GROUP BY agency_name, day
)
SELECT agency_name, day, opened, closed, CAST(SUM(opened - closed) OVER (PARTITION BY agency_name ORDER BY day) AS BIGINT) AS still_open
FROM days
