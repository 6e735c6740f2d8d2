WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY ticker ORDER BY date)
               - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS spell,
           date = max(date) OVER (PARTITION BY ticker) AS is_last
    FROM stock_prices
    WHERE close IS NOT NULL
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS bars, close,
       (count(*) FILTER (volume > 0))::INTEGER AS traded_bars, bool_or(is_last) AS ongoing
FROM numbered
GROUP BY ticker, close, spell
HAVING count(*) >= 5
