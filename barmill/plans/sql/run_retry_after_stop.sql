-- All columns but `id` and `id_at_stop`, whose values for new keys are open.
WITH extracted AS ({{daily_batch}}), {{raw_after_run}}, {{mart_after_run}}
SELECT date, ticker, s.id AS stored_id, raw.close, mart.ma30,
       if(loaded.close IS NULL, s.ingested_at, TIMESTAMP '2026-06-30 00:05:00') AS ingested_at,
       if(mart.ma30 IS NULL, NULL, TIMESTAMP '2026-06-30 00:05:00') AS processed_at
FROM raw
LEFT JOIN stock_prices s USING (date, ticker)
LEFT JOIN loaded USING (date, ticker)
LEFT JOIN mart USING (date, ticker)
