SELECT bar_id, 'date' AS column_name, 'null' AS violation, run_id FROM bar_feed WHERE date IS NULL
UNION ALL
SELECT bar_id, 'ticker', 'null', run_id FROM bar_feed WHERE ticker IS NULL
UNION ALL
SELECT bar_id, 'ticker', 'too_long', run_id FROM bar_feed WHERE length(ticker) > 20
UNION ALL
SELECT bar_id, name, 'overflow', run_id
FROM bar_feed UNPIVOT (price FOR name IN (open, high, low, close, adj_close))
WHERE isfinite(price) AND abs(price) >= 99999999.99995
