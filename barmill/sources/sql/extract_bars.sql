SELECT * EXCLUDE (file_id) FROM ({{newest_vendor_bars}})
