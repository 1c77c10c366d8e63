-- needs: realized_trades
WITH seen AS (
    SELECT *, year(trade_date) < tax_year AS is_old, avg_price * current_quantity AS cost
    FROM (SELECT *, unnest(range(year(trade_date), 2026))::INT AS tax_year FROM realized_trades)
)
SELECT user_id, ticker, tax_year,
       coalesce(last(current_quantity ORDER BY trade_date, trade_seq) FILTER (is_old), 0) AS opening_quantity,
       coalesce(last(cost ORDER BY trade_date, trade_seq) FILTER (is_old), 0) AS opening_cost,
       last(current_quantity ORDER BY trade_date, trade_seq) AS closing_quantity,
       last(cost ORDER BY trade_date, trade_seq) AS closing_cost,
       sum(if(is_old, 0, taxes)) AS taxes, sum(if(is_old, 0, gain)) AS profit
FROM seen
GROUP BY user_id, ticker, tax_year
HAVING opening_quantity <> 0 OR NOT bool_and(is_old)
