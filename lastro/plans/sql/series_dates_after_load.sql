-- needs: incremental_quote_load
SELECT asset, currency, max(quote_date) AS last_stored_date FROM incremental_quote_load GROUP BY ALL
