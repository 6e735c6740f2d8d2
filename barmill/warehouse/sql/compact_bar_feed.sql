SELECT date, ticker, open, high, low, close, adj_close, volume, bar_id,
       count(*) OVER copies AS deliveries, min(fetched_at) OVER copies AS first_fetched_at
FROM ({{sound_feed}})
WINDOW copies AS (PARTITION BY date, ticker)
QUALIFY row_number() OVER (copies ORDER BY fetched_at DESC, bar_id DESC) = 1
