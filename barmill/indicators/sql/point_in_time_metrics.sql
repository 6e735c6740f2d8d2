WITH fetched AS (
    SELECT ticker, date, last(close ORDER BY fetched_at, bar_id) AS close
    FROM ({{sound_feed}})
    WHERE fetched_at <= TIMESTAMP '2026-06-16'
    GROUP BY ticker, date
), known AS (
    SELECT * FROM stock_prices
    WHERE close IS NOT NULL AND coalesce(ingested_at <= TIMESTAMP '2026-06-16', true)
), closes AS (
    SELECT 0 AS batch, ticker, date, coalesce(fetched.close, known.close::DOUBLE) AS close
    FROM known FULL JOIN fetched USING (ticker, date)
)
SELECT ticker, bars, date, close, ma7, ma30, rsi14, daily_return, volatility
FROM ({{series_metrics}})
WHERE bar_no = bars
