WITH sizes AS (
    SELECT file_id, count(*) AS bar_lines FROM ({{vendor_lines}}) WHERE line_no > 1 GROUP BY file_id
), layouts AS (
    SELECT file_id, bar_lines, array_to_string(names, ',') AS layout,
           coalesce(array_to_string([n FOR n IN expected IF n NOT IN names], ','), '')
               AS missing_columns,
           coalesce(array_to_string([n FOR n IN names IF n NOT IN expected], ','), '')
               AS dropped_columns,
           'close' IN names AND 'adj_close' NOT IN names AS adj_close_copied
    FROM (SELECT *, ['date', 'open', 'high', 'low', 'close', 'adj_close', 'volume'] AS expected
          FROM sizes JOIN ({{vendor_headers}}) USING (file_id))
)
SELECT file_id, ticker,
       CASE WHEN failure IS NOT NULL THEN 'failed'
            WHEN bar_lines IS NULL THEN 'empty'
            ELSE 'read' END AS status,
       coalesce(bar_lines, 0) AS bar_lines,
       layout, missing_columns, dropped_columns, adj_close_copied
FROM vendor_files LEFT JOIN layouts USING (file_id)
