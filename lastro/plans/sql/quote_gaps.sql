-- needs: usable_quotes
SELECT asset, currency, quote_date + 1 AS gap_start,
       lead(quote_date, 1, DATE '2025-08-01')
           OVER (PARTITION BY asset, currency ORDER BY quote_date) - 1 AS gap_end,
       (gap_end - quote_date)::INT AS missing_days, gap_end = '2025-07-31' AS is_open,
       quote_value AS value_before
FROM usable_quotes
WHERE currency <> 'prc' AND quote_date <= '2025-07-31'
QUALIFY missing_days >= 5
