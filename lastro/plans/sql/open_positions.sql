SELECT ticker, ticker || '.SA' AS symbol, count(*) AS holders, sum(held)::DOUBLE AS total_quantity
FROM (SELECT user_id, ticker, sum(quantity::DECIMAL(30, 6)) AS held FROM stock_trades GROUP BY ALL)
WHERE held > 0
GROUP BY ALL
