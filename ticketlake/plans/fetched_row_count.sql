-- Rows fetched per run (repeats included), distinct positions and pages.
SELECT run_no, COUNT(*) AS fetched,
       COUNT(DISTINCT (page, pos)) AS distinct_positions,
       COUNT(DISTINCT page) AS pages
FROM request_feed
GROUP BY run_no
