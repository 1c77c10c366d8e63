-- needs: swaps_after_ledger_load, ledger_earnings, ledger_fiat_deposits, withdrawal_load
SELECT 'swaps' AS table_name, user_id, event_id, swap_date AS event_date,
       received_currency AS currency, received_amount AS amount, action
FROM swaps_after_ledger_load
UNION ALL
SELECT 'earnings', user_id, event_id, earning_date, currency, earning_amount, 'inserted'
FROM ledger_earnings
UNION ALL
SELECT 'brl_deposits', user_id, event_id, deposit_date, 'BRL', value_brl, 'inserted'
FROM ledger_fiat_deposits
UNION ALL
SELECT 'withdraws', user_id, event_id, withdraw_date, currency_amount, amount, 'inserted'
FROM withdrawal_load
