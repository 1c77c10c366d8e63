-- needs: normalize_trade_sheet
SELECT line_id, user_id, trade_date, ticker, quantity, price, taxes
FROM normalize_trade_sheet ANTI JOIN stock_trades USING (user_id, trade_date, ticker, quantity, price)
WHERE reject_reason IS NULL
