-- needs: dividend_load
SELECT *, (SELECT sum(quantity) FROM stock_trades t WHERE t.user_id = i.user_id
           AND t.ticker = i.ticker AND year(trade_date) <= tax_year) AS year_end_quantity
FROM (SELECT user_id, year(income_date)::INT AS tax_year, ticker, income_type, count(*) AS payments,
             count(DISTINCT income_source) AS sources, coalesce(sum(amount), 0) AS income
      FROM dividend_load GROUP BY ALL) i
