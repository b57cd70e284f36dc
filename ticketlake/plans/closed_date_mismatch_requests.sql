-- Work list: status disagrees with the presence of a closed date.
SELECT s.unique_key, s.agency, a.agency_name, s.status, s.closed_date,
       CASE WHEN s.status = 'Closed' THEN 'Closed' ELSE 'Not Closed' END AS status_closed,
       CASE WHEN s.closed_date IS NULL THEN 'No Closed Date' ELSE 'Closed Date Present' END AS "closed_date_present"
FROM request_store s
LEFT JOIN agency_dim a ON s.agency = a.agency
WHERE (s.status = 'Closed' AND s.closed_date IS NULL)
   OR (s.status <> 'Closed' AND s.closed_date IS NOT NULL)
