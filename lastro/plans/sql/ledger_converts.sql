-- needs: valid_entries
WITH pairs AS (
    SELECT user_id, event_id, event_date,
           list(change ORDER BY line_id) AS changes, list(coin ORDER BY line_id) AS coins
    FROM valid_entries WHERE operation = 'Binance Convert'
    GROUP BY ALL HAVING count(*) = 2
), sides AS (
    SELECT *, if(changes[1] > 0, 1, 2) AS received, if(changes[1] < 0, 1, 2) AS paid FROM pairs
)
SELECT user_id, event_id, event_date AS swap_date, changes[received] AS received_amount,
       0::DOUBLE AS paid_taxes_amount, -changes[paid] AS paid_amount,
       coins[received] AS received_currency, NULL::VARCHAR AS paid_taxes_currency,
       coins[paid] AS paid_currency, 'binance' AS exchange_name
FROM sides
