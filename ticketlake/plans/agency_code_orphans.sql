-- Agency values missing from the dimension, with a case- and space-insensitive near match.
WITH c AS (
    SELECT agency, COUNT(*) AS requests FROM request_store GROUP BY agency
),
o AS (
    SELECT * FROM c WHERE agency IS NULL OR agency NOT IN (SELECT agency FROM agency_dim)
),
n AS (
    SELECT upper(trim(agency)) AS norm, MIN(agency) AS near_match FROM agency_dim GROUP BY 1
)
SELECT o.agency, o.requests, n.near_match
FROM o LEFT JOIN n ON upper(trim(o.agency)) = n.norm
