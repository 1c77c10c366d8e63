-- needs: usable_quotes
WITH days AS (
    SELECT user_id,
           unnest(generate_series(min(trade_date), DATE '2025-07-31', INTERVAL 1 DAY))::DATE AS value_date
    FROM stock_trades GROUP BY user_id
), positions AS (
    SELECT user_id, value_date, ticker, sum(quantity::DECIMAL(18, 6))::DOUBLE AS held,
           sum(price * quantity + taxes) AS paid
    FROM days JOIN stock_trades USING (user_id) WHERE trade_date <= value_date GROUP BY ALL
)
SELECT user_id, value_date, count(*) FILTER (held > 0) AS open_positions,
       count(*) FILTER (held > 0 AND quote_value IS NULL) AS unpriced_positions,
       coalesce(sum(held * quote_value) FILTER (held > 0), 0) AS market_value, sum(paid) AS net_invested
FROM positions
ASOF LEFT JOIN (SELECT * FROM usable_quotes WHERE currency = 'BRL')
    ON asset = ticker AND quote_date <= value_date
GROUP BY ALL
