-- needs: valid_entries, unified_swaps, ledger_earnings, ledger_fiat_deposits
WITH moved (user_id, coin, amount) AS (
    SELECT user_id, received_currency, received_amount FROM unified_swaps
    UNION ALL SELECT user_id, paid_currency, -paid_amount FROM unified_swaps
    UNION ALL SELECT user_id, paid_taxes_currency, -paid_taxes_amount FROM unified_swaps
    UNION ALL SELECT user_id, currency, earning_amount FROM ledger_earnings
    UNION ALL SELECT user_id, 'BRL', value_brl FROM ledger_fiat_deposits
), recorded AS (
    SELECT user_id, coin, sum(amount::DECIMAL(30, 8)) AS recorded FROM moved GROUP BY ALL
), raw AS (
    SELECT user_id, coin, sum(change::DECIMAL(30, 8)) AS ledger,
           coalesce(sum(change::DECIMAL(30, 8))
               FILTER (operation IN ('Withdraw', 'Simple Earn Flexible Subscription')), 0) AS transfer
    FROM valid_entries GROUP BY ALL
)
SELECT user_id, coin, ledger::DOUBLE AS ledger_total, coalesce(recorded, 0)::DOUBLE AS recorded_total,
       transfer::DOUBLE AS transfer_total,
       (ledger - coalesce(recorded, 0) - transfer)::DOUBLE AS unexplained
FROM raw LEFT JOIN recorded USING (user_id, coin)
