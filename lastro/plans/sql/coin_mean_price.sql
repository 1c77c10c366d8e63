-- needs: usable_quotes
WITH RECURSIVE dollars AS (
    SELECT if(currency = 'BRL', 'BRL', asset) AS coin, quote_date,
           if(currency = 'BRL', 1 / quote_value, quote_value) AS price
    FROM usable_quotes WHERE currency = 'USDT' AND asset <> 'BRL' OR asset = 'USD' AND currency = 'BRL'
), valued AS (
    SELECT s.*, if(paid_amount = 0, 0,
                   coalesce(paid_amount * if(paid_currency = 'USDT', 1, p.price),
                            received_amount * if(received_currency = 'USDT', 1, r.price))) AS worth
    FROM (SELECT * FROM crypto_swaps WHERE swap_date IS NOT NULL) s
    ASOF LEFT JOIN dollars p ON p.coin = paid_currency AND p.quote_date <= swap_date
    ASOF LEFT JOIN dollars r ON r.coin = received_currency AND r.quote_date <= swap_date
), legs AS (
    SELECT user_id, coin, side, units::DECIMAL(30, 8) AS quantity, worth,
           row_number() OVER (PARTITION BY user_id, coin ORDER BY swap_date, event_id, side) AS n
    FROM (SELECT *, unnest([1, 2]) AS side, unnest([paid_currency, received_currency]) AS coin,
                 unnest([-paid_amount, received_amount]) AS units FROM valued)
    WHERE worth IS NOT NULL AND coin <> 'BRL'
), states (user_id, coin, n, average, held) AS (
    SELECT DISTINCT user_id, coin, 0::BIGINT, 0::DOUBLE, 0::DECIMAL(30, 8) FROM legs
    UNION ALL
    SELECT user_id, coin, t.n, if(side = 1, average, {next_average: worth}), held + quantity
    FROM states s JOIN legs t USING (user_id, coin) WHERE t.n = s.n + 1
)
SELECT user_id, coin, arg_max(held::DOUBLE, n) AS quantity, arg_max(average, n) AS mean_price_usd
FROM states
GROUP BY ALL
