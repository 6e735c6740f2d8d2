SELECT run_id, date, ticker,
       count(*) - 1 AS surplus,
       count(DISTINCT (open, high, low, close, adj_close, volume)) AS versions,
       max(bar_id) AS last_bar_id
FROM ({{clean_feed}})
GROUP BY run_id, date, ticker
HAVING count(*) > 1
