-- needs: valid_entries, clean_swap_events
WITH legs AS (
    SELECT *, operation IN ('Transaction Buy', 'Transaction Revenue') AS got,
           operation IN ('Transaction Spend', 'Transaction Sold') AS gave,
           operation = 'Transaction Fee' AS fee
    FROM valid_entries
    ANTI JOIN clean_swap_events USING (user_id, event_id)
    ANTI JOIN inspected_keys USING (user_id, event_id)
    WHERE is_swap_leg
)
SELECT user_id, event_id, event_date AS swap_date, sum(change) FILTER (got) AS received_amount,
       coalesce(-sum(change) FILTER (fee), 0) AS paid_taxes_amount,
       -sum(change) FILTER (gave) AS paid_amount, max(coin) FILTER (got) AS received_currency,
       max(coin) FILTER (fee) AS paid_taxes_currency, max(coin) FILTER (gave) AS paid_currency,
       'binance' AS exchange_name, count(*) AS legs
FROM legs
GROUP BY ALL
HAVING count(DISTINCT coin) FILTER (got) = 1 AND count(DISTINCT coin) FILTER (gave) = 1
   AND count(DISTINCT coin) FILTER (fee) <= 1
