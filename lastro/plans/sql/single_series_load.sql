-- needs: rate_series_quotes
SELECT quote_date, asset, currency, row_number() OVER (ORDER BY quote_date) AS row_no,
       s.quote_value AS old_value, coalesce(n.quote_value, s.quote_value) AS quote_value,
       CASE WHEN n.asset IS NULL THEN 'kept' WHEN s.asset IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM (SELECT * FROM quotations WHERE asset = 'CDI' AND currency = 'prc') s
FULL JOIN rate_series_quotes n USING (quote_date, asset, currency)
