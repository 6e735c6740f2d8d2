WITH RECURSIVE links AS (
    SELECT old_ticker, arg_max(new_ticker, change_id) AS new_ticker
    FROM ticker_changes
    WHERE new_ticker <> old_ticker
    GROUP BY old_ticker
), walks AS (
    SELECT old_ticker, new_ticker AS reached, [old_ticker] AS seen FROM links
    UNION ALL
    SELECT w.old_ticker, l.new_ticker, list_append(seen, reached)
    FROM walks w JOIN links l ON l.old_ticker = w.reached
    WHERE NOT list_contains(seen, reached)
), ends AS (
    SELECT * FROM walks WHERE reached NOT IN (SELECT old_ticker FROM links)
)
SELECT old_ticker, reached AS current_ticker, len(seen)::INTEGER AS hops, reached IS NULL AS cyclic,
       (SELECT count(*) FROM stock_prices WHERE ticker = old_ticker) AS stored_bars
FROM links LEFT JOIN ends USING (old_ticker)
