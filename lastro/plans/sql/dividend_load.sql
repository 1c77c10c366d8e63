SELECT user_id, {iso_date: date_text} AS income_date, ticker, income_type, income_source,
       {number: amount_text} AS amount
FROM income_sheet
WHERE income_date IS NOT NULL AND ticker <> '' AND income_type <> '' AND income_source <> ''
  AND (amount IS NOT NULL OR coalesce(amount_text, '') = '')
QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, date_text, ticker, income_type, income_source)
