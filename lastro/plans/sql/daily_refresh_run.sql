-- needs: incremental_quote_load, open_positions, equity_quotes, ledger_load
WITH actions (stage, table_name, action) AS (
    SELECT 1, 'quotations', action FROM incremental_quote_load
    UNION ALL SELECT 2, 'quotations', 'kept' FROM incremental_quote_load
    UNION ALL SELECT 2, 'quotations', 'inserted' FROM equity_quotes JOIN open_positions USING (symbol)
              WHERE quote_date <= '2025-07-31' AND quote_date > coalesce(
                  (SELECT max(s.quote_date) FROM incremental_quote_load s
                   WHERE asset = ticker AND currency = 'BRL'), '2020-01-01')
    UNION ALL SELECT 3, table_name, action FROM ledger_load
    UNION ALL SELECT unnest([1, 2]), 'quotations', NULL
    UNION ALL SELECT 3, unnest(['swaps', 'earnings', 'brl_deposits', 'withdraws']), NULL
)
SELECT stage, table_name, count(*) FILTER (action <> 'inserted') AS rows_before,
       count(*) FILTER (action = 'inserted') AS rows_inserted,
       count(*) FILTER (action = 'updated') AS rows_updated, count(action) AS rows_after
FROM actions
GROUP BY ALL
