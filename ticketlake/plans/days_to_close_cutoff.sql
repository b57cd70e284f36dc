-- Candidate count, exact global cutoff and how many candidates it drops.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(created_date AS TIMESTAMP) END AS created, CASE WHEN regexp_full_match(closed_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(closed_date AS TIMESTAMP) END AS closed
    FROM request_store
),
dur AS (
    SELECT *, date_diff('microsecond', created, closed) / 86400000000.0 AS days
    FROM parsed
    WHERE created IS NOT NULL AND closed IS NOT NULL
),
cand AS (
    SELECT a.agency_name, d.complaint_type, d.days
    FROM dur d
    JOIN agency_dim a ON d.agency = a.agency
    WHERE a.agency_name IS NOT NULL AND d.days >= 0
),
cut AS (SELECT quantile_cont(days, 0.9999) AS cutoff FROM cand)
SELECT (SELECT COUNT(*) FROM cand) AS n,
       (SELECT cutoff FROM cut) AS cutoff,
       (SELECT COUNT(*) FROM cand WHERE days >= (SELECT cutoff FROM cut)) AS dropped
