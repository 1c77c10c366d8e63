-- needs: valid_entries, clean_swap_events
WITH legs AS (
    SELECT user_id, event_id, account, event_date, substr(operation, 13) AS leg, coin,
           sum(change) AS amount
    FROM valid_entries SEMI JOIN clean_swap_events USING (user_id, event_id)
    WHERE is_swap_leg
    GROUP BY ALL
)
SELECT user_id, event_id, account, event_date AS swap_date,
       arg_max(amount, leg = 'Buy') FILTER (leg IN ('Buy', 'Revenue')) AS received_amount,
       coalesce(-max(amount) FILTER (leg = 'Fee'), 0) AS paid_taxes_amount,
       -arg_max(amount, leg = 'Spend') FILTER (leg IN ('Spend', 'Sold')) AS paid_amount,
       arg_max(coin, leg = 'Buy') FILTER (leg IN ('Buy', 'Revenue')) AS received_currency,
       max(coin) FILTER (leg = 'Fee') AS paid_taxes_currency,
       arg_max(coin, leg = 'Spend') FILTER (leg IN ('Spend', 'Sold')) AS paid_currency,
       'binance' AS exchange_name
FROM legs
GROUP BY ALL
