WITH closes AS (
    SELECT run.date AS batch, bar.ticker, bar.date, bar.close
    FROM stock_prices run JOIN stock_prices bar
      ON bar.ticker = run.ticker AND bar.date BETWEEN run.date - 60 AND run.date
    WHERE run.close IS NOT NULL AND bar.close IS NOT NULL
)
SELECT date, ticker, bars::INTEGER AS window_rows, ma30, volatility, rsi14
FROM ({{series_metrics}})
WHERE date = batch
