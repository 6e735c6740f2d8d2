SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS row_count,
       count(*) - count(date) AS null_dates,
       count(*) - count(ticker) AS null_tickers,
       count(*) - count(close) AS null_closes,
       count(*) FILTER (close < 0) AS negative_closes,
       count(*) FILTER (volume < 0) AS negative_volumes,
       count(*) FILTER (date IS NULL OR ticker IS NULL OR close IS NULL OR close < 0 OR volume < 0)
           AS bad_rows
FROM ({{clean_feed}})
GROUP BY window_start
