-- needs: coin_allocation_shares, usable_quotes
SELECT user_id, count(*) AS coins, count(*) - count(price_usd) AS unpriced_coins,
       coalesce(sum(value_usd), 0) AS current_value_usd,
       coalesce(sum(quantity * if(coin = 'USDT', 1, highest)), 0) AS peak_value_usd
FROM coin_allocation_shares
LEFT JOIN (SELECT asset AS coin, max(quote_value) AS highest FROM usable_quotes
           WHERE currency = 'USDT' AND quote_date <= '2025-07-31' GROUP BY ALL) USING (coin)
GROUP BY ALL
