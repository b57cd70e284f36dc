-- Requests per created month and agency name.
WITH m AS (
    SELECT strftime(CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(created_date AS TIMESTAMP) END, '%Y-%m') AS month, agency
    FROM request_store
)
SELECT m.month, a.agency_name, COUNT(*) AS requests
FROM m LEFT JOIN agency_dim a ON m.agency = a.agency
WHERE m.month IS NOT NULL
GROUP BY m.month, a.agency_name
