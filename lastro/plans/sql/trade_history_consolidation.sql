-- needs: normalize_trade_sheet, typed_legacy_trades, legacy_sheet_cleanse
WITH RECURSIVE sources AS (
    SELECT *, 'stored' AS origin, 1 AS rank, [trade_seq] AS place FROM stock_trades
    UNION ALL BY NAME
    SELECT *, 'sheet' AS origin, 2 AS rank, [line_id] AS place
    FROM normalize_trade_sheet WHERE reject_reason IS NULL
    UNION ALL BY NAME
    SELECT *, 'legacy_csv' AS origin, 3 AS rank, [file_id, row_no] AS place FROM typed_legacy_trades
    UNION ALL BY NAME
    SELECT *, 'legacy_sheet' AS origin, 4 AS rank, [file_id, row_no] AS place
    FROM legacy_sheet_cleanse
), winners AS (
    SELECT *, count(*) OVER same_trade - 1 AS dropped_copies
    FROM sources
    WINDOW same_trade AS (PARTITION BY user_id, trade_date, ticker, quantity, price)
    QUALIFY row_number() OVER (same_trade ORDER BY rank, place DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ticker ORDER BY trade_date, rank, place) AS n
    FROM winners
), states (user_id, ticker, n, average, held) AS (
    SELECT DISTINCT user_id, ticker, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM numbered
    UNION ALL
    SELECT user_id, ticker, t.n, {next_average: price * quantity + taxes}, held + quantity
    FROM states s JOIN numbered t USING (user_id, ticker) WHERE t.n = s.n + 1
)
SELECT user_id, trade_date, ticker, quantity, price, taxes, origin, dropped_copies,
       average AS avg_price, held AS current_quantity
FROM numbered JOIN states USING (user_id, ticker, n)
