-- needs: uploaded_rows
SELECT file_id, row_no, user_id, {iso_date: cell['PostingDatetime'][:10]} AS deposit_date,
       {number: cell['CR']} AS value_brl, 'coinext' AS exchange_name
FROM uploaded_rows
WHERE kind = 'deposit_postings' AND list_has_all(header, ['PostingDatetime', 'CR'])
  AND (deposit_date IS NOT NULL OR cell['PostingDatetime'] IS NULL)
  AND (value_brl IS NOT NULL OR cell['CR'] IS NULL)
