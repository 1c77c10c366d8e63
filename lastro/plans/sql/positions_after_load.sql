-- needs: incremental_trade_load, unseen_trades
WITH load_order AS (
    SELECT user_id, trade_date, ticker, quantity, price, trade_seq AS place FROM stock_trades
    UNION ALL
    SELECT user_id, trade_date, ticker, quantity, price, max(line_id)
    FROM unseen_trades GROUP BY ALL
)
SELECT user_id, ticker, max(trade_date) AS last_trade_date,
       last(avg_price ORDER BY trade_date, is_new, place) AS avg_price,
       last(current_quantity ORDER BY trade_date, is_new, place) AS current_quantity,
       sum(quantity::DECIMAL(30, 6))::DOUBLE AS net_quantity
FROM incremental_trade_load JOIN load_order USING (user_id, trade_date, ticker, quantity, price)
GROUP BY user_id, ticker
