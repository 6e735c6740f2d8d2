WITH closes AS (
    SELECT 0 AS batch, ticker, date, close::DOUBLE AS close FROM stock_prices WHERE close > 0
), metrics AS ({{series_metrics}}), starts AS (
    SELECT *, unnest([1, 5, 20]) AS horizon FROM metrics WHERE bar_no >= 15 AND rsi14 IS NOT NULL
)
SELECT least(floor(s.rsi14 / 10) * 10, 90)::INTEGER AS rsi_band, horizon, count(*) AS observations,
       avg(later.close / s.close - 1) AS mean_return,
       avg((later.close > s.close)::INTEGER) AS up_share
FROM starts s JOIN metrics later ON later.ticker = s.ticker AND later.bar_no = s.bar_no + horizon
GROUP BY rsi_band, horizon
