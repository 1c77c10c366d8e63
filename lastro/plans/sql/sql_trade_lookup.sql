SELECT trade_seq, user_id, trade_date, ticker, quantity, price, taxes,
       -quantity * price - taxes AS proceeds,
       (SELECT quote_value FROM quotations
        WHERE asset = ticker AND currency = 'BRL' AND quote_date = trade_date) AS close_price
FROM stock_trades
WHERE quantity < 0 AND year(trade_date) = 2024
