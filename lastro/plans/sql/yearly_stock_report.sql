-- needs: realized_trades
WITH years AS (
    SELECT user_id, ticker, max(trade_date) AS last_trade_date, sum(taxes) AS taxes, sum(gain) AS profit,
           first(t ORDER BY trade_date DESC, current_quantity, trade_seq) AS lowest,
           first(t ORDER BY trade_date DESC, current_quantity DESC, trade_seq) AS highest
    FROM realized_trades t WHERE year(trade_date) = 2024 GROUP BY user_id, ticker
)
SELECT user_id, ticker, last_trade_date, closing.current_quantity,
       closing.avg_price * closing.current_quantity AS current_position, taxes, profit
FROM (SELECT *, if(lowest.quantity < 0, lowest, highest) AS closing FROM years)
