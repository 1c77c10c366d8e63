-- Each dated swap's exact change to each currency that it names.
SELECT * REPLACE (change::DECIMAL(30, 8) AS change)
FROM (SELECT *, received_currency AS coin, received_amount AS change, true AS is_receipt FROM crypto_swaps
      UNION ALL SELECT *, paid_currency, -paid_amount, false FROM crypto_swaps
      UNION ALL SELECT *, paid_taxes_currency, -paid_taxes_amount, false FROM crypto_swaps)
WHERE coin IS NOT NULL AND swap_date IS NOT NULL
