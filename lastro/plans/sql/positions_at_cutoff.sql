SELECT user_id, ticker,
       sum(if(is_old AND units > 0, amount, 0))::DOUBLE AS total_invested_old,
       sum(if(units > 0, amount, 0))::DOUBLE AS total_invested_current,
       sum(if(is_old, units, 0))::DOUBLE AS quantity_old, sum(units)::DOUBLE AS quantity_current,
       -sum(if(is_old, amount, 0))::DOUBLE AS profit_old, -sum(amount)::DOUBLE AS profit_current
FROM (SELECT user_id, ticker, trade_date < '2024-01-01' AS is_old, quantity::DECIMAL(30, 6) AS units,
             (price * quantity + taxes)::DECIMAL(30, 6) AS amount
      FROM stock_trades WHERE trade_date <= '2024-12-31')
GROUP BY ALL
