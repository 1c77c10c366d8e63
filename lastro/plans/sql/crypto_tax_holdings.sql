-- needs: swap_movements
SELECT user_id, coalesce(exchange_name, 'unknown') AS exchange_name, coin,
       sum(if(year(swap_date) < 2024, change, 0))::DOUBLE AS quantity_old,
       sum(if(year(swap_date) = 2024 AND is_receipt, change, 0))::DOUBLE AS acquired,
       sum(if(year(swap_date) = 2024 AND NOT is_receipt, -change, 0))::DOUBLE AS disposed,
       sum(change)::DOUBLE AS quantity_current,
       sum(if(year(swap_date) = 2024 AND is_receipt AND paid_currency = 'BRL',
              paid_amount::DECIMAL(30, 8), 0))::DOUBLE AS brl_paid
FROM swap_movements
WHERE coin <> 'BRL' AND year(swap_date) <= 2024
GROUP BY ALL
HAVING quantity_old <> 0 OR acquired <> 0 OR disposed <> 0
