WITH cells AS (
    SELECT *, month_text || '-01' AS first_day, regexp_replace(amount_text, '[^0-9,.-]', '', 'g') AS t,
           replace(CASE WHEN NOT (t LIKE '%,%' AND t LIKE '%.%') THEN t
                        WHEN strpos(reverse(t), ',') < strpos(reverse(t), '.') THEN replace(t, '.', '')
                        ELSE replace(t, ',', '') END, ',', '.') AS cleaned
    FROM allocation_sheet
), typed AS (
    SELECT line_id, user_id, macroallocation, {number: cleaned} AS money,
           coalesce(amount_text != '', false) AS is_given,
           date_trunc('month', coalesce({iso_date: first_day}, {iso_date: month_text},
                                        {day_first_date: month_text}))::DATE AS year_month
    FROM cells
), winners AS (
    SELECT * FROM typed WHERE year_month IS NOT NULL AND macroallocation != ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, year_month, macroallocation)
)
SELECT user_id, year_month, macroallocation,
       CASE WHEN line_id IS NULL THEN a.amount WHEN is_given THEN coalesce(money, 0) END AS amount,
       coalesce(is_given AND money IS NULL, false) AS amount_defaulted,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN a.user_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM allocations a FULL JOIN winners USING (user_id, year_month, macroallocation)
