WITH rolled AS (
    SELECT ticker, period, date_trunc(period, date)::DATE AS period_start, max(date) AS last_date,
           first(open ORDER BY date) FILTER (open IS NOT NULL) AS open,
           max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
           sum(volume)::DECIMAL(38, 0) AS volume, count(*)::INTEGER AS bars
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM stock_prices WHERE close IS NOT NULL)
    GROUP BY ticker, period, period_start
)
SELECT *, close::DOUBLE / nullif(lag(close) OVER periods, 0)::DOUBLE - 1 AS period_return
FROM rolled
WINDOW periods AS (PARTITION BY ticker, period ORDER BY period_start)
