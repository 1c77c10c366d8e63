-- needs: rebuild_cost_basis
WITH snapshot AS (
    SELECT * FROM rebuild_cost_basis WHERE trade_date < '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY user_id, ticker ORDER BY trade_date DESC, trade_seq DESC) = 1
)
SELECT t.trade_seq, user_id, ticker, t.trade_date, coalesce(s.avg_price, 0) AS start_avg_price,
       coalesce(s.current_quantity, 0) AS start_quantity, t.avg_price, t.current_quantity
FROM rebuild_cost_basis t LEFT JOIN snapshot s USING (user_id, ticker)
WHERE t.trade_date >= '2024-01-01'
