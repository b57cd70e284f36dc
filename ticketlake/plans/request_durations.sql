-- Parsed creation and closing instants and the days between them.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(created_date AS TIMESTAMP) END AS created, CASE WHEN regexp_full_match(closed_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(closed_date AS TIMESTAMP) END AS closed
    FROM request_store
),
dur AS (
    SELECT *, date_diff('microsecond', created, closed) / 86400000000.0 AS days
    FROM parsed
    WHERE created IS NOT NULL AND closed IS NOT NULL
)
SELECT unique_key, agency, created, closed, days AS days_to_close
FROM dur
