-- needs: typed_entries
SELECT *,
       operation IN ('Transaction Buy', 'Transaction Revenue', 'Transaction Spend',
                     'Transaction Sold', 'Transaction Fee') AS is_swap_leg,
       CASE WHEN operation = 'Staking Rewards' THEN 'binance_staking'
            WHEN operation IN ('Simple Earn Flexible Interest', 'Simple Earn Locked Rewards')
            THEN 'binance_simple_earn' END AS reward_source
FROM typed_entries
WHERE reason IS NULL
