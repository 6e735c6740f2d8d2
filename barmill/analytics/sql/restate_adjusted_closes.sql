WITH notices AS (
    SELECT ticker, ex_date, kind, arg_max(amount, action_id) AS amount
    FROM corporate_actions
    WHERE isfinite(amount) AND amount > 0
    GROUP BY ticker, ex_date, kind
), last_bars AS (
    SELECT ticker, max(date) AS last_date, arg_max(close, date) AS previous_close
    FROM ({{daily_returns}})
    GROUP BY ticker
), steps AS (
    SELECT date, ticker, close, adj_close, previous_close, split_ratio, dividend
    FROM ({{daily_returns}}) JOIN ({{total_return_index}}) USING (date, ticker)
    UNION ALL
    SELECT max(ex_date), ticker, NULL, NULL, previous_close,
           product(if(kind = 'split', amount, 1)), sum(if(kind = 'dividend', amount, 0))
    FROM last_bars JOIN notices USING (ticker)
    WHERE ex_date > last_date
    GROUP BY ticker, previous_close
), factors AS (
    SELECT *,
           if(dividend < previous_close, 1 - dividend / previous_close, 1) / split_ratio AS factor
    FROM steps
), adjusted AS (
    SELECT date, ticker, adj_close, close * coalesce(product(factor) OVER later, 1) AS restated
    FROM factors
    WINDOW later AS (
        PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
SELECT *, abs(adj_close - restated) > 0.001 * restated + 0.0001 AS stale
FROM adjusted
WHERE restated IS NOT NULL
