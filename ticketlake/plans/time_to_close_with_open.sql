WITH parsed AS (
  SELECT agency, status, closed_date,
    CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN try_cast(created_date AS TIMESTAMP) END AS created,
    CASE WHEN regexp_full_match(closed_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN try_cast(closed_date AS TIMESTAMP) END AS closed,
    CASE WHEN regexp_full_match(resolution_action_updated_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN try_cast(resolution_action_updated_date AS TIMESTAMP) END AS resolved
  FROM request_store
), last_seen AS (
  SELECT greatest(max(created), max(resolved)) AS seen FROM parsed
), durations AS (
  SELECT d.agency_name, p.closed IS NOT NULL AS ended,
    date_diff('microsecond', p.created, coalesce(p.closed, l.seen)) / 86400000000.0 AS days
  FROM parsed p JOIN agency_dim d ON p.agency = d.agency CROSS JOIN last_seen l
  WHERE d.agency_name IS NOT NULL AND p.created IS NOT NULL
    AND (p.closed >= p.created OR (p.closed_date IS NULL AND p.status <> 'Closed'))
), times AS (
  SELECT agency_name, days, count(*) FILTER (ended) AS ends, count(*) AS n FROM durations GROUP BY ALL
), risks AS (
  SELECT *, sum(n) OVER (PARTITION BY agency_name ORDER BY days DESC) AS at_risk FROM times
), curve AS (
  SELECT *, exp(sum(CASE WHEN ends = at_risk THEN -1e9 ELSE ln(1 - ends / at_risk) END) OVER (PARTITION BY agency_name ORDER BY days)) AS waiting FROM risks
)
SELECT agency_name, sum(ends)::BIGINT AS closed, sum(n - ends)::BIGINT AS open,
  min(days) FILTER (ends > 0 AND waiting <= 0.75 + 1e-10) AS p25_days,
  min(days) FILTER (ends > 0 AND waiting <= 0.5 + 1e-10) AS median_days,
  min(days) FILTER (ends > 0 AND waiting <= 0.25 + 1e-10) AS p75_days
FROM curve GROUP BY agency_name
