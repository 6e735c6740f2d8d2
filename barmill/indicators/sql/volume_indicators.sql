WITH steps AS (
    SELECT date, ticker, close, if(volume > 0, volume, 0) AS traded,
           coalesce(sign(close - lag(close) OVER (PARTITION BY ticker ORDER BY date)), 0) AS side
    FROM stock_prices
    WHERE close IS NOT NULL
)
SELECT date, ticker,
       sum(close::DOUBLE * traded) OVER (series ROWS 29 PRECEDING)
           / nullif(sum(traded) OVER (series ROWS 29 PRECEDING), 0) AS vwap30,
       traded / nullif(avg(traded) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)
           AS relative_volume,
       (sum(side * traded) OVER series)::DECIMAL(38, 0) AS obv
FROM steps
WINDOW series AS (PARTITION BY ticker ORDER BY date)
