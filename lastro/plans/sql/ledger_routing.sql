-- needs: valid_entries, clean_swap_events
WITH claimed AS (
    SELECT line_id, user_id, event_id,
           CASE WHEN is_swap_leg AND c.user_id IS NOT NULL THEN 'default_swaps'
                WHEN is_swap_leg THEN 'manual_input_swaps'
                WHEN operation = 'Binance Convert'
                THEN if(count(*) OVER (PARTITION BY user_id, event_id, operation) = 2,
                        'converts', 'manual_input_needed_converts')
                WHEN reward_source IS NOT NULL THEN 'earn'
                WHEN operation = 'Airdrop Assets' THEN 'airdrops'
                WHEN operation = 'Deposit' AND coin = 'BRL' THEN 'brl_deposits'
                WHEN operation = 'Simple Earn Flexible Subscription' THEN 'earn_subscription'
                WHEN operation = 'Withdraw' THEN 'withdraws' END AS claim
    FROM valid_entries LEFT JOIN clean_swap_events c USING (user_id, event_id)
)
SELECT line_id, user_id, event_id,
       if(count(claim) OVER (PARTITION BY user_id, event_id) = 0, 'remaining_records', claim) AS bucket
FROM claimed
