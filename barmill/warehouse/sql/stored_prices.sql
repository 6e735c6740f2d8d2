-- Fragment: select items, whichever price columns and averages there are, as they are stored.
TRY_CAST(round(TRY_CAST(COLUMNS('^(open|high|low|close|adj_close|ma7|ma30)$')::VARCHAR
                        AS DECIMAL(38, 10)), 4) AS DECIMAL(12, 4))
