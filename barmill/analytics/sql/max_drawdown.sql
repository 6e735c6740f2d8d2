WITH falls AS (
    SELECT ticker, date, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak,
           1 - close::DOUBLE / peak::DOUBLE AS drawdown
    FROM stock_prices
    WHERE close > 0
), troughs AS (
    SELECT * FROM falls
    WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(drawdown, 10) DESC, date) = 1
)
SELECT ticker, max(f.drawdown) AS max_drawdown,
       max(f.date) FILTER (f.date < t.date AND f.close = t.peak) AS peak_date,
       max(t.date) AS trough_date,
       min(f.date) FILTER (f.date > t.date AND f.close >= t.peak) AS recovery_date
FROM falls f LEFT JOIN troughs t USING (ticker)
GROUP BY ticker
