-- needs: running_quantity
WITH marked AS (
    SELECT *, count(*) FILTER (current_quantity >= 0) OVER position AS spell,
           lead(trade_date) OVER position AS next_date
    FROM running_quantity
    WINDOW position AS (PARTITION BY user_id, ticker ORDER BY trade_date, trade_seq)
)
SELECT first(trade_seq ORDER BY trade_date, trade_seq) AS start_trade_seq, user_id, ticker,
       min(trade_date) AS start_date, last(next_date ORDER BY trade_date, trade_seq) AS covered_date,
       count(*) AS trades, min(current_quantity) AS lowest_quantity
FROM marked
WHERE current_quantity < 0
GROUP BY user_id, ticker, spell
