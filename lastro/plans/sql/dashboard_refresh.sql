-- needs: incremental_trade_load, allocation_load, all_exchange_swaps, incremental_quote_load
WITH stock_trades AS (FROM incremental_trade_load),
allocations AS (FROM allocation_load),
crypto_swaps AS (FROM all_exchange_swaps),
all_prices AS (
    WITH quotations AS (SELECT * EXCLUDE (action) FROM incremental_quote_load)
    SELECT * FROM quotations
    UNION ALL SELECT * EXCLUDE (is_new) FROM ({query: held_ticker_quote_load}) WHERE is_new
),
quotations AS (FROM all_prices),
worth AS (
    SELECT user_id, max(total_brl) AS total,
           max(value_brl) FILTER (macroallocation = 'Stocks') AS stocks,
           max(value_brl) FILTER (macroallocation = 'Crypto') AS crypto
    FROM ({query: net_worth_overview}) GROUP BY user_id
)
SELECT user_id, coalesce(total, 0) AS total_brl, coalesce(stocks, 0) AS stocks_brl,
       coalesce(crypto, 0) AS crypto_brl, invested, gross_profit, net_profit, gross_with_income,
       roi, rate_profit, profit_brl AS crypto_profit_brl
FROM worth
FULL JOIN ({query: profit_kpis}) USING (user_id)
FULL JOIN ({query: rate_equivalent_value}) USING (user_id)
FULL JOIN ({query: wallet_profit}) USING (user_id)
