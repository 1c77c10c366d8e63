-- needs: benchmark_comparison, valued_positions
WITH history AS (
    SELECT *, row_number() OVER so_far AS n, max(wallet_index) OVER so_far AS highest
    FROM benchmark_comparison WINDOW so_far AS (PARTITION BY user_id ORDER BY month_end)
)
SELECT user_id, count(*) - 1 AS months,
       pow(arg_max(wallet_index, n) / 100, 12 / nullif(months, 0)) - 1 AS annual_return,
       stddev_samp(wallet_factor) FILTER (n > 1) * sqrt(12) AS annual_volatility,
       max(1 - wallet_index / highest) AS max_drawdown,
       (SELECT max(value) / sum(value) FROM valued_positions v WHERE v.user_id = h.user_id)
           AS top_position_share
FROM history h
GROUP BY user_id
