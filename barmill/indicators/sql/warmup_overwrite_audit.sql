WITH closes AS (
    SELECT unnest(if(date >= DATE '2026-03-30', ['window', 'full'], ['full'])) AS batch,
           ticker, date, close
    FROM stock_prices
    WHERE close IS NOT NULL AND date <= DATE '2026-05-29'
), metrics AS ({{series_metrics}})
SELECT date, ticker, w.bar_no::INTEGER AS window_row,
       w.ma30 AS ma30_window, w.rsi14 AS rsi14_window, w.volatility AS volatility_window,
       f.ma30 AS ma30_full, f.rsi14 AS rsi14_full, f.volatility AS volatility_full
FROM metrics w JOIN metrics f USING (date, ticker)
WHERE w.batch = 'window' AND f.batch = 'full'
