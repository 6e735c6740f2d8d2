-- Fragment: the bars that the run of 2026-06-29 extracts.
SELECT * FROM ({{extract_bars}})
WHERE date IS NULL OR date BETWEEN DATE '2026-04-30' AND DATE '2026-06-29'
