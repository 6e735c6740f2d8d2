WITH measured AS (
    SELECT date, ticker,
           stddev_samp(daily_return) OVER (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
               AS volatility
    FROM ({{daily_returns}})
    QUALIFY bar_no > 30
)
SELECT *, rank() OVER ranking AS place, percent_rank() OVER ranking AS percentile
FROM measured
WINDOW ranking AS (PARTITION BY date ORDER BY round(volatility, 8))
