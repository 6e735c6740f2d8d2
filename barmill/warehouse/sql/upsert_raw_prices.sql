-- All columns but `id`, whose values for new keys are open.
WITH loads AS (
    SELECT run_id, max(fetched_at) AS ingested_at
    FROM ({{clean_feed}})
    GROUP BY run_id
    HAVING NOT bool_or({{bar_is_unstorable}})
), written AS (
    SELECT date, ticker, {{stored_prices}}, volume, ingested_at
    FROM ({{clean_feed}}) JOIN loads USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY run_id DESC, bar_id DESC) = 1
)
SELECT id AS stored_id, written.* FROM written LEFT JOIN stock_prices USING (date, ticker)
UNION ALL
SELECT * FROM stock_prices ANTI JOIN written USING (date, ticker)
