-- needs: series_quotes
WITH loaded AS (
    SELECT quote_date, asset, currency, last(quote_value ORDER BY payload_id, element_no) AS new_value
    FROM series_quotes WHERE quote_date >= DATE '2024-01-01' - lookback_days GROUP BY ALL
)
SELECT quote_date, asset, currency, quote_value AS old_value, new_value,
       CASE WHEN q.asset IS NULL THEN 'added' WHEN quote_value IS NULL THEN 'filled'
            WHEN abs(quote_value - new_value) > abs(new_value) / 1e9 THEN 'revised' END AS change_kind
FROM loaded LEFT JOIN quotations q USING (quote_date, asset, currency)
WHERE change_kind IS NOT NULL
