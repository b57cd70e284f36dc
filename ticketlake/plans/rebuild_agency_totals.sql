-- Request count per agency code over the whole fact table, NULL code included, with its name.
SELECT s.agency, a.agency_name, CAST(COUNT(*) AS DOUBLE) AS total_count_by_agency
FROM request_store s
LEFT JOIN agency_dim a ON s.agency = a.agency
GROUP BY s.agency, a.agency_name
