WITH closes AS (
    SELECT 0 AS batch, ticker, date, close FROM stock_prices WHERE close IS NOT NULL
)
SELECT date, ticker, close, ma7, ma30, rsi14, daily_return, volatility FROM ({{series_metrics}})
