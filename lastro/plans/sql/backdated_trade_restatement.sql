-- needs: unseen_trades, rebuild_cost_basis
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ticker
                                 ORDER BY trade_date, trade_seq NULLS LAST, line_id) AS n
    FROM (SELECT * FROM stock_trades UNION ALL BY NAME SELECT * FROM unseen_trades)
), states (user_id, ticker, n, trade_seq, average, held) AS (
    SELECT DISTINCT user_id, ticker, 0::BIGINT, NULL::BIGINT, 0::DOUBLE, 0::DOUBLE FROM unseen_trades
    UNION ALL
    SELECT user_id, ticker, t.n, t.trade_seq, {next_average: price * quantity + taxes}, held + quantity
    FROM states s JOIN numbered t USING (user_id, ticker) WHERE t.n = s.n + 1
)
SELECT trade_seq, user_id, ticker, trade_date, avg_price AS old_avg_price,
       current_quantity AS old_quantity, average AS new_avg_price, held AS new_quantity
FROM rebuild_cost_basis t JOIN states USING (trade_seq, user_id, ticker)
WHERE EXISTS (SELECT 1 FROM unseen_trades u
              WHERE u.user_id = t.user_id AND u.ticker = t.ticker AND u.trade_date < t.trade_date)
