WITH checked AS (
    SELECT *, len(records) AS record_count,
           [name
            FOR name IN ['date', 'ticker', 'open', 'high', 'low', 'close', 'adj_close', 'volume']
            IF name NOT IN found][1] AS first_missing
    FROM (SELECT *, list_distinct(flatten([json_keys(r) FOR r IN records])) AS found
          FROM ({{json_payloads}}))
)
SELECT batch_id,
       CASE WHEN coalesce(payload, '') = '' THEN 'no_payload'
            WHEN record_count IS NULL THEN 'unreadable'
            WHEN record_count = 0 THEN 'empty'
            WHEN first_missing IS NOT NULL THEN 'missing_column'
            ELSE 'passed' END AS verdict,
       if(record_count > 0, first_missing, NULL) AS first_missing,
       record_count
FROM checked
