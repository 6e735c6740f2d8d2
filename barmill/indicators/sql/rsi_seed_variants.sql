WITH steps AS (
    SELECT date, ticker, row_number() OVER series AS bar_no,
           count(*) OVER (PARTITION BY ticker) AS bars,
           (close - lag(close) OVER series)::DOUBLE AS change
    FROM stock_prices
    WHERE close IS NOT NULL
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), sides AS (
    SELECT *, list(greatest(side * change, 0)) FILTER (bar_no > 1)
                  OVER (PARTITION BY ticker, side ORDER BY date) AS moves
    FROM (SELECT *, unnest([1, -1]) AS side FROM steps)
), smoothed AS (
    SELECT date, ticker, side,
           if(bars >= 15, list_reduce(moves,
                                        lambda mean, move: (13 * mean + move) / 14), NULL) AS r,
           if(bar_no >= 15, list_reduce([list_avg(moves[:14])] || moves[15:],
                                        lambda mean, move: (13 * mean + move) / 14), NULL) AS w,
           if(bar_no >= 15, list_reduce(moves,
                                        lambda total, move: total * 13 / 14 + move), NULL) AS a
    FROM sides
)
SELECT date, ticker,
       100 * sum(r) FILTER (side = 1) / nullif(sum(r), 0) AS rsi_recursive,
       100 * sum(w) FILTER (side = 1) / nullif(sum(w), 0) AS rsi_wilder,
       100 * sum(a) FILTER (side = 1) / nullif(sum(a), 0) AS rsi_adjusted
FROM smoothed
GROUP BY date, ticker
