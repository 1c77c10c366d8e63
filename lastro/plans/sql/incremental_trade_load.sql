-- needs: unseen_trades, rebuild_cost_basis, latest_positions
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ticker ORDER BY trade_date, line_id) AS n
    FROM unseen_trades
), states (user_id, ticker, n, average, held) AS (
    SELECT DISTINCT user_id, ticker, 0::BIGINT, coalesce(avg_price, 0), coalesce(current_quantity, 0)
    FROM numbered LEFT JOIN latest_positions USING (user_id, ticker)
    UNION ALL
    SELECT user_id, ticker, t.n, {next_average: price * quantity + taxes}, held + quantity
    FROM states s JOIN numbered t USING (user_id, ticker) WHERE t.n = s.n + 1
)
SELECT * EXCLUDE (trade_seq), false AS is_new FROM rebuild_cost_basis
UNION ALL
SELECT user_id, trade_date, ticker, quantity, price, taxes, average, held, true
FROM numbered JOIN states USING (user_id, ticker, n)
QUALIFY n = max(n) OVER (PARTITION BY user_id, trade_date, ticker, quantity, price)
