WITH vendor AS (
    SELECT ticker, date, {{stored_prices}}
    FROM (SELECT * FROM ({{extract_bars}}) WHERE close IS NOT NULL AND date < DATE '2026-04-30')
), stale AS (
    SELECT DISTINCT ticker, date, s.id IS NULL AS is_missing
    FROM vendor v LEFT JOIN stock_prices s USING (ticker, date)
    WHERE NOT coalesce(v.close = s.close, false)
), steps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap FROM stale
), ranges AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY ticker ORDER BY date) AS range_no
    FROM steps
)
SELECT ticker, min(date) AS start_date, max(date) + 1 AS end_date, min(date) - 60 AS warmup_start,
       count(*) FILTER (is_missing) AS missing_bars,
       count(*) FILTER (NOT is_missing) AS changed_bars
FROM ranges
GROUP BY ticker, range_no
