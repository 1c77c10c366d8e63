-- needs: swaps_after_ledger_load, ledger_earnings, ledger_fiat_deposits, withdrawal_load
WITH moved (user_id, currency, cause, amount) AS (
    SELECT user_id, received_currency, 'received', received_amount FROM swaps_after_ledger_load
    UNION ALL SELECT user_id, paid_currency, 'paid', paid_amount FROM swaps_after_ledger_load
    UNION ALL SELECT user_id, paid_taxes_currency, 'fee', paid_taxes_amount FROM swaps_after_ledger_load
    UNION ALL SELECT user_id, currency, 'earned', earning_amount FROM ledger_earnings
    UNION ALL SELECT user_id, 'BRL', 'deposited', value_brl FROM ledger_fiat_deposits
    UNION ALL SELECT user_id, currency_tax, 'withdrawn', tax FROM withdrawal_load
), exact AS (
    SELECT * REPLACE (amount::DECIMAL(30, 8) AS amount) FROM moved WHERE currency IS NOT NULL
)
SELECT user_id, currency,
       sum(if(cause = 'received', amount, 0))::DOUBLE AS received,
       sum(if(cause = 'earned', amount, 0))::DOUBLE AS earned,
       sum(if(cause = 'deposited', amount, 0))::DOUBLE AS deposited,
       sum(if(cause = 'paid', amount, 0))::DOUBLE AS paid,
       sum(if(cause = 'fee', amount, 0))::DOUBLE AS swap_fees,
       sum(if(cause = 'withdrawn', amount, 0))::DOUBLE AS withdrawal_fees,
       sum(if(cause IN ('received', 'earned', 'deposited'), amount, -amount))::DOUBLE AS balance
FROM exact
GROUP BY ALL
