WITH raw_counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM stock_prices)
    ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
), counts AS (
    SELECT 'raw.stock_prices' AS table_name, * FROM raw_counts
    UNION ALL
    SELECT 'mart.stock_metrics',
           unnest(['id', 'date', 'ticker', 'close', 'ma7', 'ma30', 'rsi14', 'daily_return',
                   'volatility', 'processed_at']), 0
)
SELECT table_name, column_name,
       CASE WHEN column_name IN ('id', 'volume') THEN 'bigint'
            WHEN column_name = 'date' THEN 'date'
            WHEN column_name = 'ticker' THEN 'string'
            WHEN column_name IN ('ingested_at', 'processed_at') THEN 'timestamp_ntz'
            WHEN column_name IN ('rsi14', 'daily_return', 'volatility') THEN 'decimal(8,4)'
            ELSE 'decimal(12,4)' END AS data_type,
       filled_rows
FROM counts
