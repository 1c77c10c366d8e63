-- needs: typed_corrections, reviewed_keys_append
WITH corrections AS (
    SELECT * EXCLUDE (file_id, row_no) FROM typed_corrections
    QUALIFY row_number() OVER (PARTITION BY user_id, event_id ORDER BY file_id DESC, row_no DESC) = 1
), merged AS (
    SELECT *, if((user_id, event_id) IN (SELECT user_id, event_id FROM crypto_swaps),
                 'updated', 'inserted') AS action
    FROM corrections
    UNION ALL BY NAME
    SELECT * EXCLUDE (processed_at), 'kept' AS action
    FROM crypto_swaps ANTI JOIN corrections USING (user_id, event_id)
)
SELECT *, (user_id, event_id) IN (SELECT user_id, event_id FROM reviewed_keys_append) AS reviewed
FROM merged
