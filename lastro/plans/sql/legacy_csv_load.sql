-- needs: typed_legacy_trades
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ticker ORDER BY trade_date, file_id, row_no) AS n
    FROM typed_legacy_trades
), states (user_id, ticker, n, average, held) AS (
    SELECT DISTINCT user_id, ticker, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM numbered
    UNION ALL
    SELECT user_id, ticker, t.n, {next_average: price * quantity + taxes}, held + quantity
    FROM states s JOIN numbered t USING (user_id, ticker) WHERE t.n = s.n + 1
)
SELECT user_id, trade_date, ticker, quantity, price, taxes,
       average AS avg_price, held AS current_quantity
FROM numbered JOIN states USING (user_id, ticker, n)
QUALIFY n = max(n) OVER (PARTITION BY user_id, trade_date, ticker, quantity, price)
