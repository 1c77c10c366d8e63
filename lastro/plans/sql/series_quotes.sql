-- needs: readable_quotes, quote_fetch_windows
-- Every readable quote up to the as-of day, once for each series row that it belongs to.
SELECT quote_date, w.asset, w.currency, quote_value, payload_id, element_no, window_start, lookback_days
FROM readable_quotes q
JOIN quote_fetch_windows w ON w.provider = q.provider AND w.request_symbol = q.symbol
JOIN quote_series USING (series_id)
WHERE quote_date <= window_end
