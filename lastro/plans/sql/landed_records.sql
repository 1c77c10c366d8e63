-- needs: uploaded_swap_rows, ledger_csv_scan, typed_withdrawals, posting_deposits, hand_swap_insert
-- needs: typed_corrections, legacy_sheet_cleanse, typed_legacy_trades, payload_elements
-- Every data row of the readable uploads and every element of the readable payloads.
WITH data_rows AS (
    SELECT file_id, row_no, kind FROM uploaded_swap_rows
    UNION ALL
    SELECT file_id, row_no, kind FROM uploaded_rows
    WHERE list_has_all(header, CASE kind
        WHEN 'ledger' THEN ['User_ID', 'UTC_Time', 'Account', 'Operation', 'Coin', 'Change']
        WHEN 'withdrawals' THEN ['Date(UTC+0)', 'Coin', 'Amount', 'Fee', 'Address']
        WHEN 'deposit_postings' THEN ['PostingDatetime', 'CR']
        WHEN 'reviewed_ids' THEN ['id']
        WHEN 'legacy_trades' THEN []
        WHEN 'legacy_sheet' THEN [
            'Data', 'Mês', 'Papel', 'Qtde', 'Preço', 'Taxas', 'IRRF', 'Montante sem corretagem',
            'Montante com corretagem', 'Preço com corretagem', 'Estoque posição',
            'Estoque preço médio', 'Compra ou Venda?', 'Corretora'] END)
), accepted (file_id, row_no, record_date, amount) AS (
    SELECT file_id, row_no, event_date, coin_change FROM ledger_csv_scan
    WHERE COLUMNS(['event_date', 'account', 'coin', 'coin_change']) IS NOT NULL
    UNION ALL SELECT file_id, row_no, withdraw_date, amount FROM typed_withdrawals
    UNION ALL SELECT file_id, row_no, deposit_date, value_brl FROM posting_deposits
    UNION ALL SELECT file_id, row_no, swap_date, received_amount FROM typed_corrections
    UNION ALL SELECT file_id, row_no, swap_date, received_amount FROM hand_swap_insert
    UNION ALL SELECT file_id, row_no, trade_date, quantity FROM legacy_sheet_cleanse
    UNION ALL SELECT file_id, row_no, trade_date, quantity FROM typed_legacy_trades
    UNION ALL SELECT file_id, row_no, NULL, NULL FROM uploaded_rows
              WHERE kind = 'reviewed_ids' AND cell['id'] IS NOT NULL
)
SELECT 'export_files' AS source, file_id AS source_id, row_no AS record_no, kind,
       a.row_no IS NOT NULL AS accepted, record_date, amount
FROM data_rows LEFT JOIN accepted a USING (file_id, row_no)
UNION ALL
SELECT 'quote_payloads', payload_id, element_no, provider, readable,
       if(readable, quote_date, NULL), if(readable, quote_value, NULL)
FROM (SELECT *, quote_date IS NOT NULL AND quote_value IS NOT NULL AS readable
      FROM payload_elements)
