-- needs: valid_entries
SELECT user_id, event_id, event_date AS earning_date, coin AS currency, reward_source AS source,
       change AS earning_amount, count(*) OVER (PARTITION BY user_id, event_id) - 1 AS overwritten
FROM valid_entries
WHERE reward_source IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, event_id)
