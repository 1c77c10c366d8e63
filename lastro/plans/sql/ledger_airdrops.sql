-- needs: valid_entries
SELECT line_id, user_id, event_id, event_date AS swap_date, change AS received_amount,
       0::DOUBLE AS paid_taxes_amount, 0::DOUBLE AS paid_amount, coin AS received_currency,
       NULL::VARCHAR AS paid_taxes_currency, NULL::VARCHAR AS paid_currency,
       'binance' AS exchange_name
FROM valid_entries
WHERE operation = 'Airdrop Assets'
