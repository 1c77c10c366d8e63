-- needs: usable_quotes
SELECT q.quote_date, q.asset, q.currency, q.quote_value,
       if(q.currency = 'BRL', q.quote_date, r.quote_date) AS rate_date,
       if(q.currency = 'BRL', 1, r.quote_value) AS rate, q.quote_value * rate AS value_brl
FROM (SELECT *, if(currency = 'USDT', 'USD', currency) AS via FROM usable_quotes WHERE currency <> 'prc') q
ASOF LEFT JOIN (SELECT * FROM usable_quotes WHERE currency = 'BRL') r
    ON r.asset = q.via AND r.quote_date <= q.quote_date
