-- needs: quote_fetch_windows, quote_high_water_marks, open_positions
WITH windows AS (
    SELECT provider, request_symbol, window_start FROM quote_fetch_windows
    UNION ALL
    SELECT 'yfinance', symbol, coalesce(last_stored_date + 1, DATE '2020-01-02')
    FROM open_positions LEFT JOIN quote_high_water_marks ON asset = ticker AND currency = 'BRL'
), pages AS (
    SELECT provider, request_symbol, unnest(generate_series(
               min(window_start), DATE '2025-07-31', INTERVAL 1000 DAY))::DATE AS first_day
    FROM windows GROUP BY provider, request_symbol
), written AS (
    SELECT *, [CASE provider WHEN 'awesome' THEN strftime(day, '%Y%m%d')
                    WHEN 'binance' THEN epoch_ms(day)::VARCHAR
                    WHEN 'yfinance' THEN day::VARCHAR WHEN 'ipea' THEN day::VARCHAR END
               FOR day IN [first_day, last_day]] AS parameters
    FROM (SELECT *, least(first_day + 999, DATE '2025-07-31') AS last_day FROM pages)
)
SELECT * EXCLUDE (parameters), parameters[1] AS start_parameter, parameters[2] AS end_parameter
FROM written
