-- needs: swap_movements, usable_quotes
WITH months AS (
    SELECT user_id, last_day(unnest(generate_series(
               date_trunc('month', min(swap_date)), DATE '2025-07-01', INTERVAL 1 MONTH))) AS month_end
    FROM crypto_swaps GROUP BY user_id
), dollars AS (
    SELECT * FROM usable_quotes WHERE currency = 'USDT'
), held AS (
    SELECT user_id, month_end, coin, sum(change)::DOUBLE AS quantity
    FROM months JOIN swap_movements USING (user_id)
    WHERE coin <> 'BRL' AND swap_date <= month_end GROUP BY ALL HAVING quantity > 0
), valued AS (
    SELECT held.*, quantity * if(coin = 'USDT', 1, quote_value) AS value
    FROM held ASOF LEFT JOIN dollars ON asset = coin AND quote_date <= month_end
), wallets AS (
    SELECT user_id, month_end, count(coin) AS coins, count(coin) - count(value) AS unpriced_coins,
           coalesce(sum(value), 0) AS value_usd
    FROM months LEFT JOIN valued USING (user_id, month_end) GROUP BY ALL
)
SELECT wallets.*, value_usd / quote_value AS value_btc
FROM wallets ASOF LEFT JOIN (SELECT * FROM dollars WHERE asset = 'BTC') ON quote_date <= month_end
