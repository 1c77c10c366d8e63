-- needs: valid_entries, ledger_routing
SELECT line_id, user_id, event_id, event_date, bucket, account, operation, coin,
       change AS coin_change, remark
FROM valid_entries
JOIN ledger_routing USING (line_id, user_id, event_id)
ANTI JOIN inspected_keys USING (user_id, event_id)
WHERE bucket IN ('manual_input_swaps', 'manual_input_needed_converts', 'remaining_records')
  AND coalesce(operation, '') NOT IN
      ('Simple Earn Flexible Redemption', 'Simple Earn Flexible Airdrop', 'Staking Purchase')
QUALIFY bucket <> 'manual_input_swaps' OR line_id = min(line_id)
        OVER (PARTITION BY user_id, event_id, account, operation, coin, change, remark)
