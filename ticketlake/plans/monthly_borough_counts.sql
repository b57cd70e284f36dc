-- Requests, population and per-capita rate per created month and borough.
WITH pops(borough, population) AS (
    VALUES ('BRONX', 1419000), ('BROOKLYN', 2646000), ('MANHATTAN', 1628000),
           ('QUEENS', 2330000), ('STATEN ISLAND', 492734)
),
dem AS (
    SELECT strftime(CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(created_date AS TIMESTAMP) END, '%Y-%m') AS month, borough
    FROM request_store
    WHERE borough <> 'Unspecified' AND CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(created_date AS TIMESTAMP) END IS NOT NULL
),
c AS (SELECT month, borough, COUNT(*) AS requests FROM dem GROUP BY month, borough)
SELECT c.month, c.borough, c.requests, CAST(p.population AS BIGINT) AS population,
       c.requests / CAST(COALESCE(p.population, 1) AS DOUBLE) AS per_capita
FROM c LEFT JOIN pops p ON c.borough = p.borough
