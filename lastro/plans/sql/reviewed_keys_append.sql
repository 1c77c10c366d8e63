-- needs: uploaded_rows
SELECT user_id, event_id, NULL::BIGINT AS file_id FROM inspected_keys
UNION ALL
SELECT DISTINCT user_id, cell['id'], file_id
FROM uploaded_rows
WHERE kind = 'reviewed_ids' AND cell['id'] IS NOT NULL
