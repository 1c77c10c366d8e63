SELECT *, lag(year_month) OVER class AS previous_month, lag(share) OVER class AS previous_share
FROM (SELECT user_id, year_month, macroallocation, amount,
             sum(amount) OVER (PARTITION BY user_id, year_month) AS month_total,
             amount / nullif(month_total, 0) AS share
      FROM allocations)
WINDOW class AS (PARTITION BY user_id, macroallocation ORDER BY year_month)
