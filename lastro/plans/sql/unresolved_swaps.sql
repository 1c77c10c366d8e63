-- needs: routed_entries
SELECT * EXCLUDE (bucket) FROM routed_entries WHERE bucket = 'manual_input_swaps'
QUALIFY line_id = min(line_id)
        OVER (PARTITION BY user_id, event_id, account, operation, coin, coin_change, remark)
