-- The three audit labels per request.
SELECT unique_key, status,
       CASE WHEN status = 'Closed' THEN 'Closed' ELSE 'Not Closed' END AS status_closed,
       CASE WHEN resolution_action_updated_date IS NULL THEN 'Unresolved' ELSE 'Resolved' END AS "Resolved",
       CASE WHEN closed_date IS NULL THEN 'No Closed Date' ELSE 'Closed Date Present' END AS closed_date_present
FROM request_store
