WITH flows AS (
    SELECT user_id, price * quantity + taxes AS flow,
           (SELECT product(1 + quote_value / 100) FROM quotations WHERE asset = 'CDI'
            AND currency = 'prc' AND quote_date > trade_date AND quote_date <= '2025-07-31') AS growth
    FROM stock_trades WHERE trade_date <= '2025-07-31'
)
SELECT user_id, sum(flow) AS net_flow, sum(flow * coalesce(growth, 1)) AS rate_value,
       rate_value - net_flow AS rate_profit
FROM flows
GROUP BY user_id
