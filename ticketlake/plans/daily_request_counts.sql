-- Requests per created calendar day and borough.
WITH d AS (
    SELECT CAST(CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(created_date AS TIMESTAMP) END AS DATE) AS day, borough
    FROM request_store
)
SELECT day, borough, COUNT(*) AS requests
FROM d
WHERE day IS NOT NULL
GROUP BY day, borough
