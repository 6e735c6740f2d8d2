WITH parsed AS ({{vendor_bars}}), accepted AS (
    SELECT file_id FROM parsed
    GROUP BY file_id
    HAVING {{batch_verdict}} = 'passed' AND NOT bool_or({{bar_is_unstorable}})
), written AS (
    SELECT ticker, date, arg_max(close, file_id) AS close
    FROM parsed SEMI JOIN accepted USING (file_id)
    GROUP BY ticker, date
), closes AS (
    SELECT 0 AS batch, ticker, date, {{stored_prices}} FROM written
    UNION ALL
    SELECT 0, ticker, date, close
    FROM stock_prices ANTI JOIN written USING (ticker, date)
    WHERE close IS NOT NULL AND ticker IN (SELECT ticker FROM written)
)
SELECT date, ticker, {{stored_prices}}, {{stored_ratios}} FROM ({{series_metrics}})
