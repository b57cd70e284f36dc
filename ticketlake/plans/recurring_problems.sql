-- Episodes and repeated reports per complaint type, address and borough.
WITH parsed AS (
  SELECT complaint_type, incident_address, borough, status,
    CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN try_cast(created_date AS TIMESTAMP) END AS created,
    CASE WHEN regexp_full_match(closed_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN try_cast(closed_date AS TIMESTAMP) END AS closed
  FROM request_store WHERE incident_address IS NOT NULL
), valid AS (
  SELECT *, coalesce(closed, TIMESTAMP 'infinity') AS ends FROM parsed
  WHERE created IS NOT NULL AND (closed >= created OR (closed IS NULL AND status IS DISTINCT FROM 'Closed'))
), ordered AS (
  SELECT *, max(ends) OVER (PARTITION BY complaint_type, incident_address, borough ORDER BY created, ends
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_until
  FROM valid
)
SELECT complaint_type, incident_address, borough, count(*) AS requests,
  count(*) FILTER (open_until IS NULL OR created > open_until) AS episodes,
  count(*) FILTER (created <= open_until) AS repeats,
  min(created) AS first_created, max(created) AS last_created, bool_or(closed IS NULL) AS still_open
FROM ordered GROUP BY complaint_type, incident_address, borough HAVING count(*) >= 2
