-- needs: valid_entries, ledger_routing
SELECT line_id, user_id, event_id, event_date, account, operation, coin, change AS coin_change,
       remark, bucket
FROM valid_entries JOIN ledger_routing USING (line_id, user_id, event_id)
