-- needs: readable_quotes
WITH judged AS (
    SELECT *, provider IN ('awesome', 'binance', 'yfinance')
              OR provider = 'ipea' AND symbol = 'BM12_TJCDI12' AS known,
           if(json_valid(body), body, '0') AS parsed,
           CASE WHEN known AND json_type(parsed) = 'ARRAY' THEN json_array_length(parsed)::INT END AS size,
           (SELECT count(*)::INT FROM readable_quotes q WHERE q.payload_id = p.payload_id) AS readable
    FROM quote_payloads p
)
SELECT payload_id, provider, symbol,
       CASE WHEN NOT known THEN 'unknown_source' WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN size IS NULL THEN 'not_an_array' WHEN size = 0 THEN 'empty_array'
            WHEN readable = 0 THEN 'no_quotes' WHEN readable < size THEN 'some_unreadable' END AS reason,
       size AS elements, if(size IS NULL, NULL, readable) AS readable_quotes
FROM judged
WHERE reason IS NOT NULL
