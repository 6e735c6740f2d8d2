WITH repeats AS (
    SELECT ticker, (fetched_at::DATE - date)::INTEGER AS age_days,
           close <> lag(close) OVER (PARTITION BY date, ticker ORDER BY fetched_at, bar_id)
               AS is_restated
    FROM ({{sound_feed}})
    QUALIFY is_restated IS NOT NULL
), ages AS (
    SELECT age_days, count(*) AS redeliveries, count(*) FILTER (is_restated) AS restatements,
           count(DISTINCT ticker) FILTER (is_restated) AS restated_tickers
    FROM repeats
    GROUP BY age_days
)
SELECT *, sum(restatements) OVER (ORDER BY age_days) / nullif(sum(restatements) OVER (), 0)
              AS cumulative_share
FROM ages
