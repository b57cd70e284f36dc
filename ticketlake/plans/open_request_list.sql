-- Every request whose status is present and not exactly 'Closed'.
SELECT s.unique_key, s.agency, a.agency_name, s.status, s.created_date, s.closed_date,
       s.resolution_action_updated_date
FROM request_store s
LEFT JOIN agency_dim a ON s.agency = a.agency
WHERE s.status <> 'Closed'
