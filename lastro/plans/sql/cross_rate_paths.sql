-- needs: latest_quotes
WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT asset, currency, quote_value FROM latest_quotes
        WHERE currency <> 'prc' AND asset <> 'BRL' AND (asset, currency) <> ('USDT', 'USD')
        UNION ALL SELECT 'USDT', 'USD', 1
    )
), chains (asset, route, value) AS (
    SELECT 'BRL', []::VARCHAR[], 1::DOUBLE
    UNION ALL
    SELECT l.asset, [c.asset] || route, quote_value * value
    FROM chains c JOIN links l ON l.currency = c.asset
    WHERE NOT list_contains([c.asset] || route, l.asset)
)
SELECT asset, len(route)::INT AS hops, route[1] AS next_currency, value AS value_brl
FROM (SELECT DISTINCT asset FROM links) LEFT JOIN chains USING (asset)
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY len(route), route) = 1
