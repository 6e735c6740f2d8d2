WITH faults AS (
    SELECT *, nullif(concat_ws(',',
               if(date IS NULL, 'null_date', NULL),
               if(ticker IS NULL, 'null_ticker', NULL),
               if(close IS NULL, 'null_close', NULL),
               if(close < 0, 'negative_close', NULL),
               if(volume < 0, 'negative_volume', NULL)), '') AS fault
    FROM ({{clean_feed}})
), judged AS (
    SELECT *, coalesce(fault, if(bar_id < max(bar_id) OVER copies, 'duplicate', NULL)) AS reasons
    FROM faults
    WINDOW copies AS (PARTITION BY run_id, date, ticker, fault)
)
SELECT bar_id, run_id, date, ticker,
       if(reasons IS NULL, 'accepted', 'quarantine') AS destination, reasons
FROM judged
