SELECT r.run_id,
       coalesce(len(list_distinct(r.tickers)), 0)::INTEGER AS requested,
       (count(DISTINCT f.ticker) FILTER (list_contains(r.tickers, f.ticker)))::INTEGER AS delivered,
       count(f.bar_id) AS timely_bars, max(f.fetched_at) AS last_fetched_at,
       requested > 0 AND requested = delivered AS complete
FROM run_requests r
LEFT JOIN bar_feed f ON f.run_id = r.run_id
      AND f.fetched_at BETWEEN r.triggered_at AND r.triggered_at + INTERVAL 15 MINUTES
GROUP BY r.run_id, r.tickers
