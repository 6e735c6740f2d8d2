-- Fragment: each file's normalised column names.
SELECT file_id,
       [replace(lower(trim(regexp_replace(cell, '^\(''([^'']*)'',.*\)$', '\1'))), ' ', '_')
        FOR cell IN cells] AS names
FROM ({{vendor_lines}})
WHERE line_no = 1
