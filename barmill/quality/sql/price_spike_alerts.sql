WITH measured AS (
    SELECT *,
           stddev_samp(daily_return) OVER earlier AS prior_volatility,
           count(daily_return) OVER earlier AS prior_returns,
           lag(date) OVER series AS previous_date,
           lead(close) OVER series AS next_close
    FROM ({{daily_returns}})
    WINDOW series AS (PARTITION BY ticker ORDER BY date),
           earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT date, ticker, daily_return, prior_volatility,
       CASE WHEN EXISTS (
                SELECT 1 FROM corporate_actions a
                WHERE a.ticker = m.ticker AND kind = 'split' AND isfinite(amount) AND amount > 0
                  AND ex_date > m.previous_date AND ex_date <= m.date
            ) THEN 'split'
            WHEN next_close BETWEEN 0.9 * previous_close AND 1.1 * previous_close THEN 'reverted'
            ELSE 'unexplained' END AS cause
FROM measured m
WHERE prior_returns >= 20 AND prior_volatility > 0.000001
  AND abs(daily_return) > 5 * prior_volatility
