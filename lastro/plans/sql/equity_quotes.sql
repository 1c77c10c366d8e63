-- needs: readable_quotes
SELECT symbol, quote_date, quote_value, payload_id
FROM readable_quotes
WHERE provider = 'yfinance'
QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY payload_id DESC, element_no DESC) = 1
