-- needs: uploaded_rows
SELECT *
FROM uploaded_rows
WHERE list_has_all(header, ['date', 'received_amount', 'paid_taxes_amount', 'paid_amount',
                            'received_currency', 'paid_taxes_currency', 'paid_currency',
                            'exchange_name'])
  AND (kind = 'hand_swaps' OR kind = 'corrected_swaps' AND list_contains(header, 'id'))
