WITH money AS (
    SELECT *, [replace(CASE WHEN NOT (t LIKE '%,%' AND t LIKE '%.%') THEN t
                            WHEN strpos(reverse(t), ',') < strpos(reverse(t), '.') THEN replace(t, '.', '')
                            ELSE replace(t, ',', '') END, ',', '.')
               FOR t IN [regexp_replace(cell, '[^0-9,.-]', '', 'g')
                         FOR cell IN [price_text, taxes_text]]] AS cleaned
    FROM trade_sheet
)
SELECT line_id, user_id, {day_first_date: date_text} AS trade_date, nullif(ticker, '') AS ticker,
       {number: quantity_text} AS quantity,
       coalesce({number: cleaned[1]}, 0) AS price, coalesce({number: cleaned[2]}, 0) AS taxes,
       ({number: cleaned[1]}) IS NULL AS price_defaulted, ({number: cleaned[2]}) IS NULL AS taxes_defaulted,
       CASE WHEN trade_date IS NULL THEN 'bad_date' WHEN coalesce(ticker, '') = '' THEN 'no_ticker'
            WHEN quantity IS NULL THEN 'bad_quantity' END AS reject_reason
FROM money
