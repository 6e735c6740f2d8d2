WITH averages AS (
    SELECT date, ticker,
           list_reduce(list(close::DOUBLE) OVER series, lambda e, x: e + (x - e) * 2 / 13) AS ema12,
           list_reduce(list(close::DOUBLE) OVER series, lambda e, x: e + (x - e) * 2 / 27) AS ema26
    FROM stock_prices
    WHERE close IS NOT NULL
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), lines AS (
    SELECT *, ema12 - ema26 AS macd,
           list_reduce(list(ema12 - ema26) OVER (PARTITION BY ticker ORDER BY date),
                       lambda e, x: e + (x - e) * 2 / 10) AS macd_signal
    FROM averages
)
SELECT *, macd - macd_signal AS histogram FROM lines
