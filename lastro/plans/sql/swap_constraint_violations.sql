-- needs: uploaded_swap_rows
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, cell['id']) AS uses
    FROM uploaded_swap_rows WHERE kind = 'corrected_swaps'
), per_column AS (
    SELECT *, unnest(['id', 'date', 'received_amount', 'paid_taxes_amount', 'paid_amount',
                      'received_currency']) AS column_name
    FROM counted
)
SELECT file_id, row_no, column_name, user_id,
       CASE WHEN cell[column_name] IS NULL THEN if(column_name = 'date', NULL, 'not_null')
            WHEN column_name = 'date' AND ({day_first_date: cell['date']}) IS NULL THEN 'bad_type'
            WHEN column_name LIKE '%amount'
                 AND ({number: replace(cell[column_name], ',', '.')}) IS NULL THEN 'bad_type'
            WHEN column_name = 'id' AND uses > 1 THEN 'duplicate_key' END AS violation
FROM per_column
WHERE violation IS NOT NULL
