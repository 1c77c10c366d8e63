-- needs: usable_quotes
WITH months AS (
    SELECT user_id, last_day(min(trade_date)) AS base, last_day(unnest(generate_series(
               date_trunc('month', min(trade_date)), DATE '2025-07-01', INTERVAL 1 MONTH))) AS month_end
    FROM stock_trades GROUP BY user_id
), local AS (
    SELECT * FROM usable_quotes WHERE currency = 'BRL'
), held AS (
    SELECT user_id, month_end, month_end - day(month_end)::INT AS previous_end, ticker,
           sum(quantity::DECIMAL(30, 6))::DOUBLE AS units
    FROM months JOIN stock_trades USING (user_id)
    WHERE trade_date <= previous_end GROUP BY ALL HAVING units > 0
), moves AS (
    SELECT user_id, month_end, sum(units * a.quote_value) AS was, sum(units * b.quote_value) AS now
    FROM held
    ASOF JOIN local a ON a.asset = ticker AND a.quote_date <= previous_end
    ASOF JOIN local b ON b.asset = ticker AND b.quote_date <= month_end
    GROUP BY ALL
), rebased AS (
    SELECT base, month_end, asset,
           100 * arg_max(quote_value, quote_date)
               / arg_max(quote_value, quote_date) FILTER (quote_date <= base) AS level
    FROM (SELECT DISTINCT base, month_end FROM months) JOIN usable_quotes ON quote_date <= month_end
    WHERE (asset, currency) IN (('S&P500', 'USD'), ('IBOV', 'BRL'))
    GROUP BY ALL
)
SELECT user_id, month_end, coalesce(now - was, 0) AS wallet_gain, coalesce(now / was, 1) AS wallet_factor,
       100 * product(wallet_factor) OVER (PARTITION BY user_id ORDER BY month_end) AS wallet_index,
       sp500.level AS sp500_index, ibov.level AS ibov_index,
       100 * coalesce((SELECT product(1 + quote_value / 100) FROM quotations WHERE asset = 'CDI'
                       AND currency = 'prc' AND quote_date > base AND quote_date <= month_end), 1) AS cdi_index
FROM months
LEFT JOIN moves USING (user_id, month_end)
LEFT JOIN (SELECT * FROM rebased WHERE asset = 'S&P500') sp500 USING (base, month_end)
LEFT JOIN (SELECT * FROM rebased WHERE asset = 'IBOV') ibov USING (base, month_end)
