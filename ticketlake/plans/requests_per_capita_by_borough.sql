-- Requests per resident for each populated borough over the whole store, ranked.
WITH pops(borough, population) AS (
    VALUES ('BRONX', 1419000), ('BROOKLYN', 2646000), ('MANHATTAN', 1628000),
           ('QUEENS', 2330000), ('STATEN ISLAND', 492734)
),
dem AS (
    SELECT strftime(CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(created_date AS TIMESTAMP) END, '%Y-%m') AS month, borough
    FROM request_store
    WHERE borough <> 'Unspecified' AND CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(created_date AS TIMESTAMP) END IS NOT NULL
),
c AS (SELECT borough, COUNT(*) AS requests FROM dem GROUP BY borough),
r AS (
    SELECT p.borough, COALESCE(c.requests, 0) AS requests, CAST(p.population AS BIGINT) AS population,
           COALESCE(c.requests, 0) / CAST(p.population AS DOUBLE) AS per_capita
    FROM pops p LEFT JOIN c ON p.borough = c.borough
)
SELECT borough, requests, population, per_capita,
       CAST(RANK() OVER (ORDER BY per_capita DESC) AS INTEGER) AS rank
FROM r
