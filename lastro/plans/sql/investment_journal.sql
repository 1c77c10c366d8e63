-- needs: dividend_load, swaps_after_ledger_load, ledger_earnings, ledger_fiat_deposits, withdrawal_load
WITH legs (user_id, source, record_id, entry_date, leg, asset, raw) AS (
    SELECT user_id, 'trade', trade_seq::VARCHAR, trade_date, unnest(['shares', 'cash', 'fee']),
           unnest([ticker, 'BRL', 'BRL']), unnest([quantity, -price * quantity, -taxes])
    FROM stock_trades
    UNION ALL
    SELECT user_id, 'income', ticker, income_date, 'cash', 'BRL', sum(amount) FROM dividend_load GROUP BY ALL
    UNION ALL
    SELECT user_id, 'swap', event_id, swap_date, unnest(['received', 'paid', 'fee']),
           unnest([received_currency, paid_currency, paid_taxes_currency]),
           unnest([received_amount, -paid_amount, -paid_taxes_amount])
    FROM swaps_after_ledger_load
    UNION ALL
    SELECT user_id, 'earning', event_id, earning_date, 'received', currency, earning_amount FROM ledger_earnings
    UNION ALL
    SELECT user_id, 'deposit', event_id, deposit_date, 'cash', 'BRL', value_brl FROM ledger_fiat_deposits
    UNION ALL
    SELECT user_id, 'withdrawal', event_id, withdraw_date, 'fee', currency_tax, -tax FROM withdrawal_load
), rounded AS (
    SELECT *, raw::DECIMAL(38, 8) AS exact FROM legs WHERE asset IS NOT NULL AND exact != 0
)
SELECT * EXCLUDE (raw, exact), exact::DOUBLE AS amount,
       sum(exact) OVER (PARTITION BY user_id, asset ORDER BY entry_date NULLS FIRST)::DOUBLE AS day_end_balance
FROM rounded
