-- needs: usable_quotes, wallet_value_series
WITH months AS (
    SELECT user_id, last_day(unnest(generate_series(
               date_trunc('month', min(day)), DATE '2025-07-01', INTERVAL 1 MONTH))) AS month_end
    FROM (SELECT user_id, trade_date AS day FROM stock_trades
          UNION ALL SELECT user_id, year_month FROM allocations)
    GROUP BY user_id
), local AS (
    SELECT * FROM usable_quotes WHERE currency = 'BRL'
), held AS (
    SELECT user_id, month_end, ticker, sum(quantity::DECIMAL(30, 6))::DOUBLE AS units
    FROM months JOIN stock_trades USING (user_id)
    WHERE trade_date <= month_end GROUP BY ALL HAVING units > 0
), classes (user_id, month_end, macroallocation, value_brl) AS (
    SELECT user_id, month_end, 'Stocks', sum(units * quote_value)
    FROM held ASOF JOIN local ON asset = ticker AND quote_date <= month_end GROUP BY ALL
    UNION ALL
    SELECT user_id, month_end, 'Crypto', value_usd * quote_value
    FROM wallet_value_series
    ASOF JOIN (SELECT * FROM local WHERE asset = 'USD') ON quote_date <= month_end
    UNION ALL
    (SELECT user_id, month_end, macroallocation, amount
     FROM months JOIN allocations USING (user_id) WHERE year_month <= month_end
     QUALIFY year_month = max(year_month) OVER (PARTITION BY user_id, month_end)
         AND macroallocation NOT IN ('Stocks', 'Crypto'))
)
SELECT *, sum(value_brl) OVER (PARTITION BY user_id, month_end) AS total_brl,
       value_brl / total_brl AS share
FROM classes
WHERE value_brl > 0
