WITH sums AS (
    SELECT date, ticker, close, row_number() OVER series AS bar_no,
           sum(close) OVER (series ROWS 6 PRECEDING) AS sum7,
           sum(close) OVER (series ROWS 29 PRECEDING) AS sum30
    FROM stock_prices
    WHERE close IS NOT NULL
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), sides AS (
    SELECT date, ticker, if(30 * sum7 > 7 * sum30, 'up', 'down') AS direction, close,
           sum7::DOUBLE / 7 AS ma7, sum30::DOUBLE / 30 AS ma30
    FROM sums
    WHERE bar_no >= 30 AND 30 * sum7 <> 7 * sum30
)
SELECT * FROM sides QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)
