-- needs: quote_high_water_marks
SELECT series_id, provider, if(provider = 'binance', upper(symbol), symbol) AS request_symbol,
       asset, currency, last_stored_date,
       coalesce(start_date, last_stored_date + 1, DATE '2020-01-02') - lookback_days AS window_start,
       DATE '2025-07-31' AS window_end, greatest(window_end - window_start + 1, 0)::INT AS window_days
FROM quote_series LEFT JOIN quote_high_water_marks USING (asset, currency)
