-- needs: latest_quotes
-- The open positions on the as-of day; the value is null without a price.
SELECT user_id, ticker, held * quote_value AS value
FROM (SELECT user_id, ticker, sum(quantity::DECIMAL(30, 6))::DOUBLE AS held FROM stock_trades
      WHERE trade_date <= '2025-07-31' GROUP BY ALL HAVING held > 0)
LEFT JOIN latest_quotes ON asset = ticker AND currency = 'BRL'
