-- needs: series_quotes
WITH loaded AS (
    SELECT quote_date, asset, currency, last(quote_value ORDER BY payload_id, element_no) AS new_value
    FROM series_quotes WHERE quote_date >= window_start GROUP BY ALL
)
SELECT quote_date, asset, currency, coalesce(new_value, quote_value) AS quote_value,
       CASE WHEN new_value IS NULL THEN 'kept' WHEN q.asset IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM quotations q FULL JOIN loaded USING (quote_date, asset, currency)
