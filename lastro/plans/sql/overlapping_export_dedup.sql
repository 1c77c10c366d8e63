-- needs: valid_entries
WITH counted AS (
    SELECT *, count(*) OVER in_file AS copies, min(line_id) OVER in_file AS first_line_id
    FROM valid_entries
    WINDOW in_file AS
        (PARTITION BY user_id, event_id, account, operation, coin, change, remark, export_file)
)
SELECT line_id, user_id, event_id AS utc_time, operation, coin, change AS coin_change, export_file,
       count(*) OVER same - copies AS dropped_copies
FROM counted
WINDOW same AS (PARTITION BY user_id, event_id, account, operation, coin, change, remark)
QUALIFY rank() OVER (same ORDER BY copies DESC, first_line_id) = 1
