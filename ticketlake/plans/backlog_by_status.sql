-- Not-closed requests per agency name and status, with their share of the agency's requests.
WITH totals AS (
    SELECT agency, CAST(COUNT(*) AS DOUBLE) AS total
    FROM request_store
    WHERE agency IS NOT NULL
    GROUP BY agency
),
q AS (
    SELECT a.agency_name, s.status, t.total
    FROM request_store s
    LEFT JOIN agency_dim a ON s.agency = a.agency
    LEFT JOIN totals t ON s.agency = t.agency
    WHERE s.status <> 'Closed'
)
SELECT agency_name, status, COUNT(*) AS "Count",
       MAX(total) AS total_count_by_agency,
       (COUNT(*) / MAX(total)) * 100 AS percent_of_total_count
FROM q
GROUP BY agency_name, status
