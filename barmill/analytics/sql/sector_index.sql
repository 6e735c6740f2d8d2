WITH days AS (
    SELECT sector, date, count(*) AS members,
           sum(shares * previous_close::DOUBLE * daily_return)
               / sum(shares * previous_close::DOUBLE) AS index_return
    FROM ({{daily_returns}}) JOIN listings USING (ticker)
    WHERE abs(daily_return) <= 0.25 AND sector IS NOT NULL AND shares > 0
    GROUP BY sector, date
)
SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM days
