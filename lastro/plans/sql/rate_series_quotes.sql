-- needs: readable_quotes
SELECT quote_date, 'CDI' AS asset, 'prc' AS currency, quote_value, payload_id
FROM readable_quotes
WHERE provider = 'ipea' AND quote_date BETWEEN '2000-01-01' AND '2025-07-31'
QUALIFY row_number() OVER (PARTITION BY quote_date ORDER BY payload_id DESC, element_no DESC) = 1
