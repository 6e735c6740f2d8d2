WITH newest AS (
    SELECT ticker, max(date) AS newest_date
    FROM (SELECT ticker, date FROM stock_prices WHERE close IS NOT NULL
          UNION ALL
          SELECT ticker, date FROM ({{sound_feed}}))
    WHERE date <= DATE '2026-06-30'
    GROUP BY ticker
), lags AS (
    SELECT ticker, newest_date,
           if(newest_date IS NULL OR count(date) = 0, NULL, count(DISTINCT date) FILTER (
               date > newest_date AND date <= least(DATE '2026-06-30', delisted_on)
           ))::INTEGER AS days_behind
    FROM listings LEFT JOIN newest USING (ticker) LEFT JOIN trading_days USING (market)
    GROUP BY ticker, newest_date
)
SELECT *, CASE WHEN newest_date IS NULL THEN 'never_loaded'
               WHEN days_behind IS NULL THEN 'unknown'
               WHEN days_behind = 0 THEN 'current'
               ELSE 'stale' END AS status
FROM lags
