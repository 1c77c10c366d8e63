-- needs: normalize_trade_sheet, valid_entries
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ticker ORDER BY trade_date, line_id) AS n
    FROM normalize_trade_sheet WHERE reject_reason IS NULL
), states (user_id, ticker, n, average, held) AS (
    SELECT DISTINCT user_id, ticker, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM numbered
    UNION ALL
    SELECT user_id, ticker, t.n, {next_average: price * quantity + taxes}, held + quantity
    FROM states s JOIN numbered t USING (user_id, ticker) WHERE t.n = s.n + 1
)
SELECT 'trades' AS table_name, line_id, user_id, trade_date AS entry_date, ticker AS asset, quantity,
       NULL::VARCHAR AS source, average AS avg_price, held AS current_quantity, 0::BIGINT AS overwritten
FROM numbered JOIN states USING (user_id, ticker, n)
UNION ALL (
    SELECT 'earnings', line_id, user_id, event_date, coin, change, reward_source, NULL, NULL,
           count(*) OVER same_key - 1
    FROM valid_entries WHERE reward_source IS NOT NULL
    WINDOW same_key AS (PARTITION BY user_id, event_id, coin, reward_source)
    QUALIFY line_id = max(line_id) OVER same_key
)
