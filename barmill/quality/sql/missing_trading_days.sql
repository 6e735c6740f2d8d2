WITH days AS (
    SELECT *, count(*) FILTER (NOT filled) OVER (PARTITION BY ticker ORDER BY date) AS bars_so_far
    FROM ({{fill_calendar_gaps}})
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*)::INTEGER AS missing_days
FROM days
WHERE filled
GROUP BY ticker, bars_so_far
