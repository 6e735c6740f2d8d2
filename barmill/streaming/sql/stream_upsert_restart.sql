WITH accepted AS (
    SELECT * FROM ({{sound_feed}}) WHERE NOT {{bar_is_unstorable}}
), written AS (
    SELECT date, ticker, {{stored_prices}}, volume, count(*) OVER copies AS deliveries
    FROM accepted
    WINDOW copies AS (PARTITION BY date, ticker)
    QUALIFY row_number() OVER (copies ORDER BY fetched_at DESC, bar_id DESC) = 1
)
SELECT * FROM written
UNION ALL
SELECT * EXCLUDE (id, ingested_at), 0 FROM stock_prices ANTI JOIN written USING (date, ticker)
