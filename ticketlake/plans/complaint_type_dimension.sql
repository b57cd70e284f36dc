-- Distinct complaint type and descriptor pairs with request and agency counts.
SELECT complaint_type, descriptor, COUNT(*) AS requests, COUNT(DISTINCT agency) AS agencies
FROM request_store
GROUP BY complaint_type, descriptor
