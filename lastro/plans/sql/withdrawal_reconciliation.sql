-- needs: valid_entries, withdrawal_load
WITH exported AS (
    SELECT user_id, event_id AS withdrawal_id, currency_amount AS coin,
           amount + tax AS export_amount, withdraw_date + event_id[10:]::TIME AS sent
    FROM withdrawal_load
), picks AS (
    SELECT e.user_id, line_id, withdrawal_id, e.coin, -change AS ledger_amount, export_amount
    FROM (SELECT * FROM valid_entries WHERE operation = 'Withdraw') e
    LEFT JOIN exported x ON x.user_id = e.user_id AND x.coin = e.coin
                        AND abs(epoch(sent) - epoch(event_time)) <= 600
    QUALIFY row_number() OVER (PARTITION BY line_id
                               ORDER BY abs(epoch(sent) - epoch(event_time)), sent) = 1
)
SELECT *, CASE WHEN withdrawal_id IS NULL THEN 'not_in_export'
               WHEN ledger_amount::DECIMAL(30, 8) = export_amount::DECIMAL(30, 8) THEN 'matched'
               ELSE 'amount_differs' END AS status
FROM picks
UNION ALL
SELECT user_id, NULL, withdrawal_id, coin, NULL, export_amount, 'not_in_ledger'
FROM exported ANTI JOIN picks USING (user_id, withdrawal_id)
