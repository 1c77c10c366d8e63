-- needs: realized_trades
SELECT *, sum(profit) OVER (PARTITION BY user_id, year(month_start) ORDER BY month_start)
          AS profit_year_to_date
FROM (SELECT user_id, date_trunc('month', trade_date)::DATE AS month_start,
             count(*) FILTER (quantity < 0) AS sales,
             sum(if(quantity < 0, -quantity * price, 0)) AS sales_value,
             sum(taxes) AS taxes, sum(gain) AS profit
      FROM realized_trades GROUP BY ALL)
