-- Requests with a due date by outcome, per agency name.
WITH parsed AS (
  SELECT agency, status, closed_date,
    CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN try_cast(created_date AS TIMESTAMP) END AS created,
    CASE WHEN regexp_full_match(closed_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN try_cast(closed_date AS TIMESTAMP) END AS closed,
    CASE WHEN regexp_full_match(due_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN try_cast(due_date AS TIMESTAMP) END AS due,
    CASE WHEN regexp_full_match(resolution_action_updated_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN try_cast(resolution_action_updated_date AS TIMESTAMP) END AS resolved
  FROM request_store
), last_seen AS (
  SELECT greatest(max(created), max(resolved)) AS seen FROM parsed
), judged AS (
  SELECT d.agency_name,
    p.closed IS NOT NULL AND p.closed BETWEEN p.created AND p.due AS in_time,
    p.closed IS NOT NULL AND p.closed > p.due AS late,
    p.closed_date IS NULL AND p.status IS NOT NULL AND p.status <> 'Closed' AS open,
    p.due < l.seen AS past
  FROM parsed p LEFT JOIN agency_dim d ON p.agency = d.agency CROSS JOIN last_seen l
  WHERE p.created IS NOT NULL AND p.due >= p.created
), counts AS (
  SELECT agency_name, count(*) FILTER (in_time) AS in_time, count(*) FILTER (late) AS late,
    count(*) FILTER (open AND past) AS overdue, count(*) FILTER (open AND NOT past) AS pending,
    count(*) FILTER (NOT in_time AND NOT late AND NOT open) AS unclear
  FROM judged GROUP BY agency_name
)
SELECT *, (late + overdue) / nullif(in_time + late + overdue, 0) AS missed_share FROM counts
