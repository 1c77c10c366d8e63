-- needs: open_positions, equity_quotes
WITH stored AS (
    SELECT quote_date, asset, currency, quote_value, false AS is_new
    FROM quotations WHERE currency = 'BRL' AND asset IN (SELECT ticker FROM open_positions)
)
SELECT * FROM stored
UNION ALL
SELECT quote_date, ticker, 'BRL', quote_value, true
FROM equity_quotes JOIN open_positions USING (symbol)
WHERE quote_date <= '2025-07-31'
  AND quote_date > coalesce((SELECT max(s.quote_date) FROM stored s WHERE asset = ticker), '2020-01-01')
