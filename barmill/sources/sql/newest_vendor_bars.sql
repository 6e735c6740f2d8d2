-- Fragment: the bars of each listed ticker's newest file.
SELECT * FROM ({{vendor_bars}})
WHERE file_id IN (
    SELECT max(file_id) FROM vendor_files JOIN listings USING (ticker) GROUP BY ticker
)
