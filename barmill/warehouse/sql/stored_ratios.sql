-- Fragment: select items, the RSI, return and volatility as they are stored.
TRY_CAST(round(TRY_CAST(COLUMNS('^(rsi14|daily_return|volatility)$')::VARCHAR
                        AS DECIMAL(38, 10)), 4) AS DECIMAL(8, 4))
