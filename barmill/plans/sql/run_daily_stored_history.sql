WITH extracted AS ({{daily_batch}}), {{raw_after_run}}, closes AS (
    SELECT 0 AS batch, ticker, date, close FROM raw WHERE close IS NOT NULL
)
SELECT date, ticker, {{stored_prices}}, {{stored_ratios}} FROM ({{series_metrics}})
