-- Requests whose status disagrees with the presence of a closed date, per agency name.
WITH totals AS (
    SELECT agency, CAST(COUNT(*) AS DOUBLE) AS total
    FROM request_store
    WHERE agency IS NOT NULL
    GROUP BY agency
),
q AS (
    SELECT a.agency_name,
           CASE WHEN s.status = 'Closed' THEN 'Closed' ELSE 'Not Closed' END AS status_closed,
           CASE WHEN s.closed_date IS NULL THEN 'No Closed Date' ELSE 'Closed Date Present' END AS "closed_date_present",
           t.total
    FROM request_store s
    LEFT JOIN agency_dim a ON s.agency = a.agency
    LEFT JOIN totals t ON s.agency = t.agency
    WHERE (s.status = 'Closed' AND s.closed_date IS NULL)
       OR (s.status <> 'Closed' AND s.closed_date IS NOT NULL)
)
SELECT agency_name, status_closed, "closed_date_present", COUNT(*) AS "Count",
       MAX(total) AS total_count_by_agency,
       (COUNT(*) / MAX(total)) * 100 AS percent_of_total_count
FROM q
GROUP BY agency_name, status_closed, "closed_date_present"
