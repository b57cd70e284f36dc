-- Present date texts that do not parse, per request and column.
SELECT unique_key, 'created_date' AS column_name, created_date AS value FROM request_store WHERE created_date IS NOT NULL AND CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(created_date AS TIMESTAMP) END IS NULL
UNION ALL
SELECT unique_key, 'closed_date' AS column_name, closed_date AS value FROM request_store WHERE closed_date IS NOT NULL AND CASE WHEN regexp_full_match(closed_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(closed_date AS TIMESTAMP) END IS NULL
UNION ALL
SELECT unique_key, 'due_date' AS column_name, due_date AS value FROM request_store WHERE due_date IS NOT NULL AND CASE WHEN regexp_full_match(due_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(due_date AS TIMESTAMP) END IS NULL
UNION ALL
SELECT unique_key, 'resolution_action_updated_date' AS column_name, resolution_action_updated_date AS value FROM request_store WHERE resolution_action_updated_date IS NOT NULL AND CASE WHEN regexp_full_match(resolution_action_updated_date, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?') THEN TRY_CAST(resolution_action_updated_date AS TIMESTAMP) END IS NULL
