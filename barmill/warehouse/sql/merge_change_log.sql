WITH incoming AS (
    SELECT date, ticker, volume,
           round(COLUMNS('^(open|high|low|close|adj_close)$')::VARCHAR::DECIMAL(38, 10), 4)
    FROM ({{compact_bar_feed}})
), compared AS (
    SELECT date, ticker, s.id, s.close AS old_close, i.close::DOUBLE AS new_close,
           concat_ws(',',
               if(i.open IS DISTINCT FROM s.open, 'open', NULL),
               if(i.high IS DISTINCT FROM s.high, 'high', NULL),
               if(i.low IS DISTINCT FROM s.low, 'low', NULL),
               if(i.close IS DISTINCT FROM s.close, 'close', NULL),
               if(i.adj_close IS DISTINCT FROM s.adj_close, 'adj_close', NULL),
               if(i.volume IS DISTINCT FROM s.volume, 'volume', NULL)) AS changed
    FROM incoming i LEFT JOIN stock_prices s USING (date, ticker)
)
SELECT date, ticker,
       CASE WHEN id IS NULL THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END
           AS action,
       if(id IS NULL, NULL, nullif(changed, '')) AS changed_columns, old_close, new_close
FROM compared
