-- Fragment: the stored rows with a positive close, with their returns.
SELECT *, row_number() OVER series AS bar_no, lag(close) OVER series AS previous_close,
       close::DOUBLE / (lag(close) OVER series)::DOUBLE - 1 AS daily_return
FROM stock_prices
WHERE close > 0
WINDOW series AS (PARTITION BY ticker ORDER BY date)
