WITH closes AS (
    SELECT 0 AS batch, ticker, date, close FROM ({{compact_bar_feed}})
)
SELECT ticker, date, close, ma7, ma30, daily_return, volatility
FROM ({{series_metrics}})
WHERE bar_no = bars
