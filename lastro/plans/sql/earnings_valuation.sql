-- needs: valid_entries, usable_quotes
WITH priced AS (
    SELECT e.*, CASE coin WHEN 'BRL' THEN 1 WHEN 'USDT' THEN d.quote_value
                     ELSE q.quote_value * d.quote_value END AS price
    FROM (SELECT * FROM valid_entries WHERE reward_source IS NOT NULL) e
    ASOF LEFT JOIN (SELECT * FROM usable_quotes WHERE currency = 'USDT') q
        ON q.asset = coin AND q.quote_date <= event_date
    ASOF LEFT JOIN (SELECT * FROM usable_quotes WHERE asset = 'USD' AND currency = 'BRL') d
        ON d.quote_date <= event_date
)
SELECT user_id, year(event_date)::INT AS tax_year, coin, count(*) AS rewards,
       count(*) - count(price) AS unpriced_rewards, sum(change) AS quantity,
       sum(change * price) AS value_brl
FROM priced
GROUP BY ALL
