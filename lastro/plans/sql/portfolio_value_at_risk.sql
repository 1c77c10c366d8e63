-- needs: usable_quotes, valued_positions, coin_allocation_shares
WITH days AS (
    SELECT asset, currency,
           unnest(generate_series(min(quote_date), DATE '2025-07-31', INTERVAL 1 DAY))::DATE AS day
    FROM usable_quotes WHERE currency IN ('BRL', 'USDT') GROUP BY asset, currency
), daily AS (
    SELECT d.*, quote_value AS price
    FROM days d ASOF JOIN usable_quotes q ON d.asset = q.asset AND d.currency = q.currency AND day >= quote_date
), dollar AS (
    SELECT day, price AS dollar FROM daily WHERE asset = 'USD' AND currency = 'BRL'
), in_brl (kind, asset, day, price) AS (
    SELECT 'share', asset, day, price FROM daily WHERE currency = 'BRL'
    UNION ALL SELECT 'coin', asset, day, price * dollar FROM daily JOIN dollar USING (day)
              WHERE currency = 'USDT' AND asset != 'USDT'
    UNION ALL SELECT 'coin', 'USDT', day, dollar FROM dollar
), holdings (user_id, kind, asset, worth) AS (
    SELECT user_id, 'share', ticker, value FROM valued_positions
    UNION ALL SELECT user_id, 'coin', coin, value_usd * (SELECT dollar FROM dollar WHERE day = '2025-07-31')
              FROM coin_allocation_shares
), losses AS (
    SELECT user_id, sum(worth * (1 - now.price / earlier.price)) AS loss
    FROM holdings JOIN in_brl now USING (kind, asset)
    JOIN in_brl earlier ON earlier.kind = now.kind AND earlier.asset = now.asset AND earlier.day = now.day - 30
    GROUP BY user_id, now.day
), tails AS (
    SELECT user_id, count(*) AS scenarios, list(loss ORDER BY loss DESC)[:ceil(count(*) / 20)::INT] AS worst
    FROM losses GROUP BY user_id
)
SELECT user_id, value_brl, scenarios, worst[-1] AS value_at_risk, list_avg(worst) AS expected_shortfall,
       worst[1] AS worst_loss
FROM tails JOIN (SELECT user_id, sum(worth) AS value_brl FROM holdings GROUP BY ALL) USING (user_id)
