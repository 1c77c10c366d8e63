-- needs: uploaded_rows
SELECT file_id, row_no, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY file_id, row_no) AS entry_no,
       cell['UTC_Time'] AS utc_time, ({time: cell['UTC_Time']})::DATE AS event_date,
       cell['Account'] AS account, cell['Operation'] AS operation, cell['Coin'] AS coin,
       {number: cell['Change']} AS coin_change, cell['Remark'] AS remark
FROM uploaded_rows
WHERE kind = 'ledger'
  AND list_has_all(header, ['User_ID', 'UTC_Time', 'Account', 'Operation', 'Coin', 'Change'])
