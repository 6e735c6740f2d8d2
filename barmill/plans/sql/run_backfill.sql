WITH extracted AS (
    SELECT * FROM ({{extract_bars}})
    WHERE date IS NULL OR (date >= DATE '2025-01-02' AND date < DATE '2026-06-01')
), {{raw_after_run}}, {{mart_after_run}}
SELECT * FROM raw LEFT JOIN mart USING (date, ticker)
