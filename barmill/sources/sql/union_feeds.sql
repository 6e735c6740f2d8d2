SELECT 'vendor' AS source, file_id AS delivery_id, * EXCLUDE (file_id)
FROM ({{newest_vendor_bars}})
UNION ALL
SELECT 'json', * EXCLUDE (record_no) FROM ({{import_json_records}})
UNION ALL
SELECT 'feed', * EXCLUDE (bar_id, fetched_at) FROM ({{clean_feed}})
