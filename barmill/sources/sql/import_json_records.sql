WITH objects AS (
    SELECT batch_id, generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS r
    FROM ({{json_payloads}})
), texts AS (
    SELECT *, [if(json_type(r, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), r ->> name, NULL)
               FOR name IN ['open', 'high', 'low', 'close', 'adj_close', 'volume']] AS numbers
    FROM objects
), parsed AS (
    SELECT *, [if(isfinite(TRY_CAST(n AS DOUBLE)), TRY_CAST(n AS DOUBLE), NULL)
               FOR n IN numbers] AS prices
    FROM texts
)
SELECT batch_id, record_no,
       CASE WHEN json_type(r, 'date') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(r ->> 'date' AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms((r ->> 'date')::BIGINT)::DATE
            WHEN (r ->> 'date') SIMILAR TO '\d{4}-\d\d-\d\d'
            THEN TRY_CAST(r ->> 'date' AS DATE) END AS date,
       if(json_type(r, 'ticker') = 'VARCHAR', r ->> 'ticker', NULL) AS ticker,
       prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close,
       prices[5] AS adj_close,
       TRY_CAST(round(TRY_CAST(numbers[6] AS DECIMAL(38, 10))) AS BIGINT) AS volume
FROM parsed
