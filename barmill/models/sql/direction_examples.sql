-- The direction model's examples, for fitting it independently.
WITH closes AS (
    SELECT 0 AS batch, ticker, date, close::DOUBLE AS close
    FROM stock_prices
    WHERE close IS NOT NULL
), outcomes AS (
    SELECT *, lead(date) OVER series AS outcome_date, lead(close) OVER series > close AS label
    FROM ({{series_metrics}})
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, ticker, outcome_date, label,
       [rsi14 / 100] || [greatest(-0.2, least(0.2, move))
                         FOR move IN [daily_return, volatility, close / ma7 - 1, close / ma30 - 1]]
           AS features
FROM outcomes
WHERE bar_no >= 30 AND label IS NOT NULL AND rsi14 + daily_return + volatility IS NOT NULL
  AND close > 0 AND ma7 > 0 AND ma30 > 0
