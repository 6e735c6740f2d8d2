-- Fragment: the bars of every vendor file.
WITH texts AS (
    SELECT file_id, ticker, left(cells[list_position(names, 'date')], 10) AS day,
           [regexp_extract(cells[list_position(names, name)],
                           '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
            FOR name IN ['open', 'high', 'low', 'close',
                         if('adj_close' IN names, 'adj_close', 'close'), 'volume']] AS numbers
    FROM ({{vendor_lines}}) JOIN ({{vendor_headers}}) USING (file_id)
    WHERE line_no > 1
), parsed AS (
    SELECT *, [if(isfinite(TRY_CAST(n AS DOUBLE)), TRY_CAST(n AS DOUBLE), NULL)
               FOR n IN numbers] AS prices
    FROM texts
)
SELECT file_id, if(day SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(day AS DATE), NULL) AS date, ticker,
       prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close,
       prices[5] AS adj_close,
       TRY_CAST(round(TRY_CAST(numbers[6] AS DECIMAL(38, 10))) AS BIGINT) AS volume
FROM parsed
