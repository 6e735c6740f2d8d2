-- All columns but `id` and `first_id`, whose values are open.
WITH closes AS (
    SELECT TIMESTAMP '2026-06-01' AS batch, ticker, date, close::DOUBLE AS close
    FROM stock_prices
    WHERE close IS NOT NULL
    UNION ALL
    SELECT TIMESTAMP '2026-07-01', ticker, date, close FROM ({{compact_bar_feed}})
), storable AS (
    SELECT * FROM ({{series_metrics}}) WHERE NOT {{metric_is_unstorable}}
)
SELECT date, ticker, {{stored_prices}}, {{stored_ratios}}, batch AS processed_at
FROM storable
QUALIFY batch = max(batch) OVER (PARTITION BY date, ticker)
