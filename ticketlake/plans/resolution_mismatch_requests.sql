-- Work list: status disagrees with the presence of a resolution date.
SELECT s.unique_key, s.agency, a.agency_name, s.status, s.resolution_action_updated_date,
       CASE WHEN s.status = 'Closed' THEN 'Closed' ELSE 'Not Closed' END AS status_closed,
       CASE WHEN s.resolution_action_updated_date IS NULL THEN 'Unresolved' ELSE 'Resolved' END AS "Resolved"
FROM request_store s
LEFT JOIN agency_dim a ON s.agency = a.agency
WHERE (s.status = 'Closed' AND s.resolution_action_updated_date IS NULL)
   OR (s.status <> 'Closed' AND s.resolution_action_updated_date IS NOT NULL)
