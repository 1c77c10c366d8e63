-- needs: swap_movements, latest_quotes
WITH held AS (
    SELECT user_id, coin, sum(change)::DOUBLE AS quantity,
           sum(if(is_receipt AND paid_amount = 0 AND paid_currency IS NULL, change, 0))::DOUBLE
               AS airdrop_quantity
    FROM swap_movements WHERE coin <> 'BRL' AND swap_date <= '2025-07-31'
    GROUP BY ALL HAVING quantity > 0
), valued AS (
    SELECT held.*, if(coin = 'USDT', 1, quote_value) AS price_usd, quantity * price_usd AS value_usd,
           greatest(quantity - airdrop_quantity, 0) * price_usd AS bought
    FROM held LEFT JOIN latest_quotes ON asset = coin AND currency = 'USDT'
)
SELECT * EXCLUDE (bought), value_usd / sum(value_usd) OVER (PARTITION BY user_id) AS share,
       bought / nullif(sum(bought) OVER (PARTITION BY user_id), 0) AS share_without_airdrops
FROM valued
