WITH levels AS (
    SELECT *, unnest(['sector', 'market', 'total']) AS level
    FROM ({{daily_returns}}) LEFT JOIN listings USING (ticker)
)
SELECT level, date_trunc('month', date)::DATE AS month,
       if(level = 'total', 'all', coalesce(market, 'unknown')) AS market,
       if(level = 'sector', coalesce(sector, 'unknown'), 'all') AS sector,
       count(*) AS bars, count(DISTINCT ticker) AS tickers,
       sum(if(volume > 0, close::DOUBLE * volume, 0)) AS turnover,
       avg(daily_return) AS mean_return, stddev_samp(daily_return) AS return_sd
FROM levels
GROUP BY ALL
