-- needs: uploaded_swap_rows, hand_swap_insert, typed_corrections
-- Each user's files are taken in turn, with the list of that user's stored ids as the state.
WITH RECURSIVE typed AS (
    SELECT file_id, event_id FROM hand_swap_insert
    UNION ALL SELECT file_id, event_id FROM typed_corrections
), extended AS (
    -- One more line in every file makes those with a sound header and no rows show up too.
    SELECT * REPLACE (body || chr(10) || '?' AS body) FROM export_files
), readable AS (
    WITH export_files AS (FROM extended)
    SELECT file_id, count(*) - 1 AS n_rows FROM ({query: uploaded_swap_rows}) GROUP BY file_id
), files AS (
    SELECT file_id, user_id, kind, n_rows, coalesce(ids, []) AS ids,
           row_number() OVER (PARTITION BY user_id ORDER BY file_id) AS n
    FROM export_files LEFT JOIN readable USING (file_id)
    LEFT JOIN (SELECT file_id, list(event_id) AS ids FROM typed GROUP BY file_id) USING (file_id)
    WHERE kind IN ('hand_swaps', 'corrected_swaps')
), turns (user_id, n, outcome, rows_before, stored) AS (
    SELECT user_id, 0::BIGINT, '', 0::BIGINT,
           coalesce(list(event_id) FILTER (event_id IS NOT NULL), [])
    FROM (SELECT DISTINCT user_id FROM files) LEFT JOIN crypto_swaps USING (user_id)
    GROUP BY user_id
    UNION ALL
    SELECT user_id, f.n,
           CASE WHEN n_rows IS NULL THEN 'refused' WHEN n_rows > len(ids) THEN 'bad_row'
                WHEN kind = 'corrected_swaps' THEN 'committed'
                WHEN list_unique(ids) < len(ids) THEN 'repeated_key'
                WHEN list_has_any(stored, ids) THEN 'key_exists' ELSE 'committed' END AS result,
           len(stored), CASE result WHEN 'committed' THEN list_distinct(stored || ids) ELSE stored END
    FROM turns t JOIN files f USING (user_id) WHERE f.n = t.n + 1
)
SELECT file_id, user_id, kind, outcome, len(stored) - rows_before AS rows_inserted,
       if(outcome = 'committed', list_unique(ids)::BIGINT - rows_inserted, 0) AS rows_updated,
       len(stored) AS rows_after
FROM files JOIN turns USING (user_id, n)
