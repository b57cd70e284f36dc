-- Latest parseable created and resolution-update instants.
SELECT MAX(CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(created_date AS TIMESTAMP) END) AS max_created,
       MAX(CASE WHEN regexp_full_match(resolution_action_updated_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(resolution_action_updated_date AS TIMESTAMP) END) AS max_resolution
FROM request_store
