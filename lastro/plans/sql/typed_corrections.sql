-- needs: uploaded_swap_rows
SELECT file_id, row_no, user_id, cell['id'] AS event_id,
       {day_first_date: cell['date']} AS swap_date,
       {number: replace(cell['received_amount'], ',', '.')} AS received_amount,
       {number: replace(cell['paid_taxes_amount'], ',', '.')} AS paid_taxes_amount,
       {number: replace(cell['paid_amount'], ',', '.')} AS paid_amount,
       cell['received_currency'] AS received_currency,
       cell['paid_taxes_currency'] AS paid_taxes_currency,
       cell['paid_currency'] AS paid_currency, cell['exchange_name'] AS exchange_name
FROM uploaded_swap_rows
WHERE kind = 'corrected_swaps' AND event_id IS NOT NULL AND received_currency IS NOT NULL
  AND received_amount + paid_taxes_amount + paid_amount IS NOT NULL
  AND (swap_date IS NOT NULL OR cell['date'] IS NULL)
