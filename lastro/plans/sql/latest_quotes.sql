-- needs: usable_quotes
SELECT asset, currency, quote_date, quote_value, lag(quote_date) OVER series AS previous_date,
       lag(quote_value) OVER series AS previous_value,
       100 * (quote_value - previous_value) / previous_value AS change_pct,
       (DATE '2025-07-31' - quote_date)::INT AS age_days
FROM usable_quotes
WHERE quote_date <= '2025-07-31'
WINDOW series AS (PARTITION BY asset, currency ORDER BY quote_date)
QUALIFY lead(quote_date) OVER series IS NULL
