-- needs: uploaded_rows
WITH typed AS (
    SELECT file_id, row_no, user_id, {day_first_date: cells[1]} AS trade_date,
           nullif(cells[2], '') AS ticker,
           {number: replace(replace(cells[3], '.', ''), ',', '.')} AS quantity,
           {number: replace(replace(cells[4], '.', ''), ',', '.')} AS price,
           {number: replace(replace(cells[5], '.', ''), ',', '.')} AS taxes
    FROM uploaded_rows WHERE kind = 'legacy_trades'
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
