WITH fills AS (
    SELECT user_id, report_time, side, instrument, {iso_date: report_time[:10]} AS swap_date,
           {number: coalesce(nullif(base_amount, ''), '0')} AS units,
           {number: coalesce(nullif(fee, ''), '0')} AS charged,
           {number: coalesce(nullif(notional, ''), '0')} AS worth,
           CASE WHEN side = 'Sell' THEN 'BRL' WHEN instrument[:3] = 'DOG' THEN 'DOGE'
                WHEN instrument[:3] = 'LIN' THEN 'LINK' ELSE instrument[:3] END AS got,
           CASE WHEN side = 'Sell' THEN 'DOGE' WHEN instrument[4:] IN ('EBRL', 'KBRL') THEN 'BRL'
                ELSE instrument[4:] END AS gave
    FROM fill_reports WHERE side IN ('Buy', 'Sell') AND instrument <> ''
)
SELECT user_id, report_time AS event_id, swap_date,
       sum(if(side = 'Sell', -units, units)) AS received_amount, sum(charged) AS paid_taxes_amount,
       sum(worth) AS paid_amount, got AS received_currency, got AS paid_taxes_currency,
       gave AS paid_currency, 'coinext' AS exchange_name
FROM fills
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
