-- The volatility forecast's examples, for fitting it independently.
WITH moves AS (
    SELECT *, greatest(-0.25, least(0.25, daily_return)) AS move
    FROM ({{daily_returns}})
    WHERE bar_no > 1
)
SELECT date, ticker, lead(date, 10) OVER series AS outcome_date,
       stddev_samp(move) OVER (series ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS label,
       [abs(move), stddev_samp(move) OVER (series ROWS 6 PRECEDING),
        stddev_samp(move) OVER (series ROWS 29 PRECEDING)] AS features
FROM moves
WINDOW series AS (PARTITION BY ticker ORDER BY date)
QUALIFY bar_no > 30 AND outcome_date IS NOT NULL
