-- needs: uploaded_swap_rows
WITH typed AS (
    SELECT file_id, row_no, user_id, cell['exchange_name'] || '_' || cell['date'] AS event_id,
           {iso_date: cell['date']} AS swap_date,
           {number: cell['received_amount']} AS received_amount,
           {number: cell['paid_taxes_amount']} AS paid_taxes_amount,
           {number: cell['paid_amount']} AS paid_amount,
           cell['received_currency'] AS received_currency,
           cell['paid_taxes_currency'] AS paid_taxes_currency,
           cell['paid_currency'] AS paid_currency, cell['exchange_name'] AS exchange_name
    FROM uploaded_swap_rows WHERE kind = 'hand_swaps'
)
SELECT *, CASE WHEN (user_id, event_id) IN (SELECT user_id, event_id FROM crypto_swaps) THEN 'key_exists'
               WHEN row_number() OVER (PARTITION BY user_id, event_id ORDER BY file_id, row_no) = 1
               THEN 'inserted' ELSE 'repeated' END AS outcome
FROM typed
WHERE COLUMNS(* EXCLUDE (paid_taxes_currency, paid_currency)) IS NOT NULL
