WITH exact AS (
    SELECT user_id, ticker, trade_date < '2024-01-01' AS is_old, quantity > 0 AS is_buy,
           quantity::DECIMAL(30, 6) AS units, (price * quantity + taxes)::DECIMAL(30, 6) AS amount
    FROM stock_trades WHERE trade_date <= '2024-12-31'
), sums AS (
    SELECT user_id, ticker,
           sum(if(is_old AND is_buy, amount, 0)) AS invested_0, sum(if(is_buy, amount, 0)) AS invested_1,
           sum(if(is_old, units, 0)) AS units_0, sum(units) AS units_1,
           -sum(if(is_old AND NOT is_buy, amount, 0)) AS back_0, -sum(if(is_buy, 0, amount)) AS back_1
    FROM exact GROUP BY ALL
)
SELECT user_id, ticker, ticker || ' - ' || trunc(units_1)::BIGINT || ' ações emitidas' AS discrimination,
       invested_0::DOUBLE AS total_invested_old, invested_1::DOUBLE AS total_invested_current,
       units_0::DOUBLE AS quantity_old, units_1::DOUBLE AS quantity_current,
       if(back_0 = 0, 0, back_0 - invested_0)::DOUBLE AS profit_old,
       if(back_1 = 0, 0, back_1 - invested_1)::DOUBLE AS profit_current
FROM sums
WHERE invested_0 <> invested_1 OR units_0 <> units_1 OR profit_old <> profit_current
