-- needs: valid_entries
SELECT user_id, event_id
FROM (SELECT DISTINCT user_id, event_id, account, operation, coin, change, remark
      FROM valid_entries WHERE is_swap_leg)
GROUP BY ALL
HAVING count(*) IN (2, 3) AND count(DISTINCT operation) = count(*)
