-- needs: unified_swaps
SELECT * FROM (
    SELECT u.* EXCLUDE (swap_kind, candidates), if(s.user_id IS NULL, 'inserted', 'updated') AS action
    FROM unified_swaps u LEFT JOIN crypto_swaps s ON s.user_id = u.user_id AND s.event_id = u.event_id
    UNION ALL BY NAME
    SELECT * EXCLUDE (processed_at), 'kept' AS action
    FROM crypto_swaps ANTI JOIN unified_swaps USING (user_id, event_id)
)
