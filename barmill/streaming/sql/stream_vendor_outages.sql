WITH failures AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY failure ORDER BY fetched_at) AS gap
    FROM vendor_files
    WHERE failure IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY failure ORDER BY fetched_at) AS episode
    FROM failures
)
SELECT failure, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS files, count(DISTINCT ticker) AS tickers
FROM numbered
GROUP BY failure, episode
