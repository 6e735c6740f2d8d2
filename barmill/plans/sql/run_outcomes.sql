WITH {{run_statuses}}
SELECT run_id, coalesce(status, 'no_data') AS status, coalesce(row_count, 0) AS extracted_rows,
       if(status IN ('loaded', 'mart_failed'), row_count, 0) AS raw_rows,
       if(status = 'loaded', row_count, 0) AS mart_rows
FROM run_requests LEFT JOIN statuses USING (run_id)
