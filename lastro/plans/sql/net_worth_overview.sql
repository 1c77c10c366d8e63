-- needs: valued_positions, wallet_profit
WITH classes (user_id, macroallocation, value_brl) AS (
    SELECT user_id, 'Stocks', sum(value) FROM valued_positions GROUP BY ALL
    UNION ALL SELECT user_id, 'Crypto', value_brl FROM wallet_profit
    UNION ALL (SELECT user_id, macroallocation, amount FROM allocations WHERE year_month <= '2025-07-31'
               QUALIFY year_month = max(year_month) OVER (PARTITION BY user_id)
                   AND macroallocation NOT IN ('Stocks', 'Crypto'))
)
SELECT *, sum(value_brl) OVER (PARTITION BY user_id) AS total_brl, value_brl / total_brl AS share
FROM classes
WHERE value_brl > 0
