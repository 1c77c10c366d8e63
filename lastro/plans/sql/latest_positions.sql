-- needs: rebuild_cost_basis
SELECT user_id, ticker, trade_date AS last_trade_date, trade_seq AS last_trade_seq, avg_price,
       current_quantity, avg_price * current_quantity AS current_position
FROM rebuild_cost_basis
QUALIFY row_number() OVER (PARTITION BY user_id, ticker ORDER BY trade_date DESC, trade_seq DESC) = 1
