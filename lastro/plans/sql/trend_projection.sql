-- needs: usable_quotes
WITH lines AS (
    SELECT asset, currency, count(*) AS points, covar_pop(quote_value, x) / var_pop(x) AS slope,
           avg(quote_value) AS mean_y, avg(x) AS mean_x
    FROM (SELECT *, quote_date - DATE '2025-01-01' AS x FROM usable_quotes)
    WHERE currency <> 'prc' AND quote_date <= '2025-07-31'
    GROUP BY ALL HAVING count(*) > 1
)
SELECT asset, currency, target_date, points, slope AS slope_per_day,
       mean_y + slope * (target_date - DATE '2025-01-01' - mean_x) AS projected_value
FROM (SELECT *, unnest(['2025-12-31', '2028-07-31', '2030-07-31', '2035-07-31'])::DATE AS target_date
      FROM lines)
