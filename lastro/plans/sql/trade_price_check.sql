-- needs: usable_quotes
SELECT trade_seq, user_id, ticker, trade_date, price, quote_date, quote_value,
       price / quote_value AS price_ratio
FROM stock_trades
ASOF JOIN (SELECT * FROM usable_quotes WHERE currency = 'BRL') ON asset = ticker AND quote_date <= trade_date
WHERE trade_date - quote_date <= 7 AND (price > 2 * quote_value OR price < quote_value / 2)
