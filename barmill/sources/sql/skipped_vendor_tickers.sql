SELECT ticker,
       CASE WHEN file_id IS NULL THEN 'no_file'
            WHEN failure IS NOT NULL THEN 'failed'
            ELSE 'no_bars' END AS reason,
       file_id, failure
FROM listings LEFT JOIN vendor_files USING (ticker)
WHERE ticker NOT IN (SELECT ticker FROM ({{extract_bars}}))
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY file_id DESC) = 1
