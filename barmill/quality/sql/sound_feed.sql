-- Fragment: the feed rows without a fault.
SELECT * FROM ({{clean_feed}})
WHERE date IS NOT NULL AND ticker IS NOT NULL AND close >= 0 AND coalesce(volume, 0) >= 0
