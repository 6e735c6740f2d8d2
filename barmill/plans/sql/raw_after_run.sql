-- Fragment: two named subqueries, the part of `extracted` that loads and the raw table afterwards.
loaded AS (
    SELECT * FROM extracted
    WHERE (SELECT {{batch_verdict}} = 'passed' AND NOT bool_or({{bar_is_unstorable}})
           FROM extracted)
), raw AS (
    SELECT date, ticker, {{stored_prices}}, volume FROM loaded
    UNION ALL
    SELECT * EXCLUDE (id, ingested_at) FROM stock_prices ANTI JOIN loaded USING (date, ticker)
)
