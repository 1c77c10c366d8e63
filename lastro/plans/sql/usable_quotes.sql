SELECT quote_date, asset, currency, quote_value FROM quotations WHERE quote_value > 0
