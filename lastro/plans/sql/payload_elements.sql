-- Every element of every well-formed payload from a known source, with nulls where unreadable.
WITH arrays AS (
    SELECT payload_id, provider, symbol, json_extract(body, '$[*]') AS items
    FROM (SELECT * REPLACE (if(json_valid(body), body, '0') AS body) FROM quote_payloads)
    WHERE provider IN ('awesome', 'binance', 'yfinance') OR provider = 'ipea' AND symbol = 'BM12_TJCDI12'
), texts AS (
    SELECT payload_id, element_no::INT AS element_no, provider, symbol,
           CASE provider WHEN 'awesome' THEN item ->> '$.timestamp' WHEN 'binance' THEN item ->> '$[0]'
                WHEN 'yfinance' THEN item ->> '$.Date' ELSE item ->> '$.DATE' END AS day,
           CASE provider WHEN 'awesome' THEN item ->> '$.bid' WHEN 'binance' THEN item ->> '$[4]'
                WHEN 'yfinance' THEN item ->> '$.Close' ELSE item ->> '$."VALUE ((% a.m.))"' END AS value,
           {number: day} AS ticks,
           floor(ticks / if(provider = 'binance', 86400000, 86400)) AS days
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS element_no FROM arrays)
)
SELECT payload_id, element_no, provider, symbol,
       CASE WHEN provider IN ('yfinance', 'ipea') THEN {iso_date: day[:10]}
            WHEN ticks = floor(ticks) AND days BETWEEN -719162 AND 2932896
            THEN DATE '1970-01-01' + days::INT END AS quote_date,
       {number: value} AS quote_value
FROM texts
