SELECT row_number() OVER (ORDER BY ticker, date) AS row_no, * REPLACE (close::DOUBLE AS close)
FROM ({{compute_indicators}})
