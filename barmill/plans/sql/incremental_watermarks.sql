SELECT r.run_id, r.ticker, max(f.date) AS newest_date,
       last(f.close ORDER BY f.date, f.fetched_at, f.bar_id) AS close,
       max(f.fetched_at) AS last_fetched_at
FROM ({{list_entries}}) r
LEFT JOIN ({{sound_feed}}) f ON f.ticker = r.ticker AND f.fetched_at < r.triggered_at
GROUP BY r.run_id, r.ticker
