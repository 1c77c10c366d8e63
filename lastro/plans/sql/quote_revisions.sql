-- needs: readable_quotes
SELECT provider, symbol, quote_date, count(*) AS observations,
       count(DISTINCT quote_value) AS distinct_values,
       first(quote_value ORDER BY payload_id, element_no) AS first_quote,
       last(quote_value ORDER BY payload_id, element_no) AS last_quote,
       min(quote_value) AS lowest_quote, max(quote_value) AS highest_quote,
       max(payload_id) AS last_payload_id
FROM readable_quotes
GROUP BY ALL
HAVING distinct_values > 1
