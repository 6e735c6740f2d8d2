WITH batches AS (
    SELECT run_id,
           count(bar_id) AS row_count,
           count(bar_id) - count(date) AS null_dates,
           count(bar_id) - count(ticker) AS null_tickers,
           count(bar_id) - count(close) AS null_closes,
           count(*) - count(DISTINCT (date, ticker)) AS duplicates,
           count(*) FILTER (close < 0) AS negative_closes,
           count(*) FILTER (volume < 0) AS negative_volumes,
           {{batch_verdict}} AS verdict
    FROM run_requests LEFT JOIN ({{clean_feed}}) USING (run_id)
    GROUP BY run_id
)
SELECT * REPLACE (if(row_count = 0, 'empty', verdict) AS verdict) FROM batches
