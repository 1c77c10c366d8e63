-- needs: valid_entries
SELECT user_id, event_id, event_date AS deposit_date, change AS value_brl, 'binance' AS exchange_name
FROM valid_entries
WHERE operation = 'Deposit' AND coin = 'BRL'
QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, event_id)
