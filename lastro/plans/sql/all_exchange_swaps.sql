-- needs: apply_manual_corrections, unified_swaps, fill_report_swaps, hand_swap_insert
WITH sources AS (
    SELECT * EXCLUDE (action, reviewed), 'correction' AS origin, 1 AS rank
    FROM apply_manual_corrections WHERE action <> 'kept'
    UNION ALL SELECT * EXCLUDE (swap_kind, candidates), 'ledger', 2 FROM unified_swaps
    UNION ALL SELECT * EXCLUDE (processed_at), 'stored', 3 FROM crypto_swaps
    UNION ALL (SELECT *, 'fills', 4 FROM fill_report_swaps
               QUALIFY count(*) OVER (PARTITION BY user_id, event_id) = 1)
    UNION ALL SELECT * EXCLUDE (file_id, row_no, outcome), 'hand', 5
              FROM hand_swap_insert WHERE outcome = 'inserted'
)
SELECT * EXCLUDE (rank) FROM sources QUALIFY rank = min(rank) OVER (PARTITION BY user_id, event_id)
