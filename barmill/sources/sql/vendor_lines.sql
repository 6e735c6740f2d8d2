-- Fragment: each non-empty line of every vendor file that did not fail, as trimmed cells.
SELECT file_id, ticker, line_no,
       [trim(if(cell LIKE '"%', replace(regexp_replace(cell, '^"|"$', '', 'g'), '""', '"'), cell),
             ' ' || chr(9) || chr(13))
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|".*|[^,]*),', 1)] AS cells
FROM (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_id, ticker,
                 list_filter(regexp_split_to_array(body, '\r?\n'), lambda l: l <> '') AS lines
          FROM vendor_files
          WHERE failure IS NULL)
)
