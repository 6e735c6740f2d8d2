WITH kept AS (
    SELECT ticker, date, daily_return AS r FROM ({{daily_returns}}) WHERE abs(daily_return) <= 0.25
), entries AS ({{list_entries}}), watched AS (
    SELECT DISTINCT a.ticker AS ticker_a, b.ticker AS ticker_b
    FROM entries a JOIN entries b USING (run_id)
    WHERE a.ticker < b.ticker
)
SELECT ticker_a, ticker_b, count(*)::INTEGER AS common_days,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM watched
JOIN kept a ON a.ticker = ticker_a
JOIN kept b ON b.ticker = ticker_b AND b.date = a.date
GROUP BY ticker_a, ticker_b
HAVING count(*) >= 30
