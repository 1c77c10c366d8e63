-- needs: coin_allocation_shares, latest_quotes
WITH cash AS (
    SELECT user_id,
           sum(if(paid_currency = 'BRL', paid_amount, 0)
               + if(paid_taxes_currency = 'BRL', paid_taxes_amount, 0)) AS brl_spent,
           sum(if(received_currency = 'BRL', received_amount, 0)) AS brl_received
    FROM crypto_swaps WHERE swap_date <= '2025-07-31' GROUP BY ALL
), worth AS (
    SELECT user_id, sum(value_usd) AS dollars FROM coin_allocation_shares GROUP BY ALL
)
SELECT cash.*, coalesce(dollars, 0) AS value_usd, value_usd * quote_value AS value_brl,
       value_brl + brl_received - brl_spent AS profit_brl,
       100 * profit_brl / nullif(brl_spent, 0) AS profit_pct
FROM cash LEFT JOIN worth USING (user_id) LEFT JOIN latest_quotes ON asset = 'USD' AND currency = 'BRL'
