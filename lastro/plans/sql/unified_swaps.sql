-- needs: ledger_swaps, ledger_converts, ledger_airdrops
WITH competing AS (
    SELECT *, 'airdrop' AS swap_kind, 1 AS rank FROM ledger_airdrops
    UNION ALL BY NAME
    SELECT *, 'convert' AS swap_kind, 2 AS rank FROM ledger_converts
    UNION ALL BY NAME
    SELECT * EXCLUDE (account), 'swap' AS swap_kind, 3 AS rank FROM ledger_swaps
    WHERE received_amount IS NOT NULL AND paid_amount IS NOT NULL
)
SELECT * EXCLUDE (line_id, rank), count(*) OVER (PARTITION BY user_id, event_id) AS candidates
FROM competing
QUALIFY row_number() OVER (PARTITION BY user_id, event_id ORDER BY rank, line_id DESC) = 1
