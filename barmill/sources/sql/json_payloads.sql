-- Fragment: each distinct batch with its records, null unless it is an array of objects.
SELECT batch_id, payload,
       if(len([e FOR e IN elements IF coalesce(json_type(e), '') <> 'OBJECT']) = 0, elements, NULL)
           AS records
FROM (
    SELECT DISTINCT batch_id, payload,
           CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'ARRAY'
                THEN json_extract(TRY_CAST(payload AS JSON), '$[*]') END AS elements
    FROM record_batches
)
