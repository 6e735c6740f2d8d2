WITH steps AS (
    SELECT date, ticker, adj_close::DOUBLE AS price,
           count(*) OVER (PARTITION BY ticker) AS bars,
           (adj_close - lag(adj_close) OVER series)::DOUBLE AS change,
           adj_close::DOUBLE / nullif(lag(adj_close) OVER series, 0)::DOUBLE - 1 AS daily_return
    FROM stock_prices
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), framed AS (
    SELECT *,
           avg(price) OVER (series ROWS 49 PRECEDING) AS ma50,
           avg(price) OVER (series ROWS 199 PRECEDING) AS ma200,
           stddev_samp(daily_return) OVER (series ROWS 59 PRECEDING) AS volatility60,
           list_reduce(list(greatest(change, 0)) FILTER (change IS NOT NULL) OVER series,
                       lambda mean, move: (8 * mean + move) / 9) AS gains,
           list_reduce(list(greatest(-change, 0)) FILTER (change IS NOT NULL) OVER series,
                       lambda mean, move: (8 * mean + move) / 9) AS losses
    FROM steps
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, ticker, ma50, ma200, daily_return, volatility60,
       if(bars >= 10, 100 * gains / nullif(gains + losses, 0), NULL) AS rsi9
FROM framed
