WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([ticker_a, ticker_b]) AS one, unnest([ticker_b, ticker_a]) AS other
    FROM ({{watchlist_correlations}})
    WHERE correlation >= 0.7 AND 'MKTALL.QX' NOT IN (ticker_a, ticker_b)
), reach AS (
    SELECT ticker, ticker AS reached FROM stock_prices WHERE close > 0
    UNION
    SELECT ticker, other FROM reach JOIN edges ON one = reached
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM edges WHERE one = ticker) AS links
FROM reach
GROUP BY ticker
