WITH latest AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING)
                  AS year_high
    FROM ({{compute_indicators}})
    QUALIFY date = max(date) OVER (PARTITION BY ticker)
)
SELECT ticker, company, sector, date, close, ma7, ma30, rsi14, daily_return, volatility,
       CASE WHEN rsi14 > 70 THEN 'overbought'
            WHEN rsi14 < 30 THEN 'oversold'
            WHEN rsi14 IS NOT NULL THEN 'neutral' END AS rsi_zone,
       year_high, if(year_high > 0, 1 - close::DOUBLE / year_high::DOUBLE, NULL) AS below_high
FROM listings LEFT JOIN latest USING (ticker)
