SELECT asset, currency, max(quote_date) AS last_stored_date FROM quotations GROUP BY ALL
