-- needs: uploaded_rows
WITH typed AS (
    SELECT file_id, row_no, user_id, cell['Date(UTC+0)'] AS event_id,
           if(TRY_CAST(event_id[:2] AS INT) >= 69, '19', '20') || event_id AS full_time,
           ({time: full_time})::DATE AS withdraw_date, {number: cell['Amount']} AS amount,
           {number: cell['Fee']} AS tax, cell['Coin'] AS currency_amount,
           cell['Coin'] AS currency_tax, 'binance' AS source, cell['Address'] AS destiny
    FROM uploaded_rows WHERE kind = 'withdrawals'
)
SELECT * EXCLUDE (full_time)
FROM typed
WHERE COLUMNS(*) IS NOT NULL
