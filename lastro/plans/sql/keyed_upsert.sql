-- needs: payload_elements
WITH batch AS (
    SELECT quote_date, symbol[:-4] AS asset, 'BRL' AS currency,
           last(quote_value ORDER BY payload_id, element_no) AS new_value
    FROM payload_elements
    WHERE provider = 'yfinance' AND symbol LIKE '%.SA' AND quote_date IS NOT NULL
    GROUP BY ALL
)
SELECT quote_date, asset, currency, if(b.asset IS NULL, quote_value, new_value) AS quote_value,
       processed_at::DATE AS processed_date,
       CASE WHEN b.asset IS NULL THEN 'kept' WHEN q.asset IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM quotations q FULL JOIN batch b USING (quote_date, asset, currency)
