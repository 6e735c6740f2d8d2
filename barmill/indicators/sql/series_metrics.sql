-- Fragment: the five metrics over `closes` (batch, ticker, date, close), per batch and ticker.
-- The RSI is the plain recurrence, folded over all of a row's earlier changes.
WITH steps AS (
    SELECT *, row_number() OVER series AS bar_no,
           count(*) OVER (PARTITION BY batch, ticker) AS bars,
           close::DOUBLE - (lag(close) OVER series)::DOUBLE AS change,
           close::DOUBLE / nullif(lag(close) OVER series, 0)::DOUBLE - 1 AS daily_return
    FROM closes
    WINDOW series AS (PARTITION BY batch, ticker ORDER BY date)
), framed AS (
    SELECT *,
           avg(close) OVER (series ROWS 6 PRECEDING) AS ma7,
           avg(close) OVER (series ROWS 29 PRECEDING) AS ma30,
           stddev_samp(daily_return) OVER (series ROWS 29 PRECEDING) AS volatility,
           list_reduce(list(greatest(change, 0)) FILTER (bar_no > 1) OVER series,
                       lambda mean, move: (13 * mean + move) / 14) AS gains,
           list_reduce(list(greatest(-change, 0)) FILTER (bar_no > 1) OVER series,
                       lambda mean, move: (13 * mean + move) / 14) AS losses
    FROM steps
    WINDOW series AS (PARTITION BY batch, ticker ORDER BY date)
)
SELECT batch, bar_no, bars, date, ticker, close, ma7, ma30,
       if(bars >= 15, 100 * gains / nullif(gains + losses, 0), NULL) AS rsi14,
       daily_return, volatility
FROM framed
