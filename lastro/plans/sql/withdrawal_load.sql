-- needs: typed_withdrawals
SELECT * EXCLUDE (file_id, row_no)
FROM typed_withdrawals
QUALIFY row_number() OVER (PARTITION BY user_id, event_id ORDER BY file_id DESC, row_no DESC) = 1
