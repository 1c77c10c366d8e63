SELECT asset, quote_date, quote_value AS monthly_rate,
       product(1 + quote_value / 100) OVER (PARTITION BY asset ORDER BY quote_date) AS growth_index,
       100 * (product(1 + quote_value / 100)
              OVER (PARTITION BY asset, year(quote_date) ORDER BY quote_date) - 1) AS year_to_date_pct
FROM quotations
WHERE currency = 'prc' AND quote_value IS NOT NULL
