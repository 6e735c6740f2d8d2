WITH extracted AS ({{extract_bars}}), outcomes AS (
    SELECT ticker, count(*) AS bars,
           coalesce(nullif({{batch_verdict}}, 'passed'),
                    if(bool_or({{bar_is_unstorable}}), 'unstorable', 'loaded')) AS outcome
    FROM extracted
    GROUP BY ticker
), loaded AS (
    SELECT ticker, date, close FROM extracted JOIN outcomes USING (ticker) WHERE outcome = 'loaded'
), raw AS (
    SELECT ticker, date, {{stored_prices}} FROM loaded
    UNION ALL
    SELECT ticker, date, close FROM stock_prices ANTI JOIN loaded USING (date, ticker)
), histories AS (
    SELECT ticker, count(*) AS raw_rows, count(close) AS closed_rows,
           list_avg((list(close ORDER BY date DESC) FILTER (close IS NOT NULL))[:30]) AS ma30
    FROM raw
    GROUP BY ticker
)
SELECT ticker, coalesce(outcome, 'skipped') AS outcome,
       if(outcome <> 'loaded', bars, 0) AS quarantined_rows,
       coalesce(raw_rows, 0) AS raw_rows,
       if(outcome = 'loaded', closed_rows, 0) AS mart_rows,
       if(outcome = 'loaded', ma30, NULL) AS last_ma30
FROM listings
LEFT JOIN outcomes USING (ticker)
LEFT JOIN (SELECT * EXCLUDE (ma30), {{stored_prices}} FROM histories) USING (ticker)
