WITH closes AS (
    SELECT 0 AS batch, ticker, date, close FROM stock_prices WHERE close IS NOT NULL
), extremes AS (
    SELECT *, if(rsi14 > 70, 'overbought', 'oversold') AS zone,
           bar_no - row_number() OVER (PARTITION BY ticker, rsi14 > 70 ORDER BY date) AS episode
    FROM ({{series_metrics}})
    WHERE bar_no >= 15 AND (rsi14 > 70 OR rsi14 < 30)
)
SELECT ticker, zone, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS bars,
       if(zone = 'overbought', max(rsi14), min(rsi14)) AS extreme_rsi,
       bool_or(bar_no = extremes.bars) AS ongoing
FROM extremes
GROUP BY ticker, zone, episode
