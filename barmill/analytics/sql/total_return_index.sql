WITH notices AS (
    SELECT ticker, ex_date, kind, arg_max(amount, action_id) AS amount
    FROM corporate_actions
    WHERE isfinite(amount) AND amount > 0
    GROUP BY ticker, ex_date, kind
), steps AS (
    SELECT *, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous_date
    FROM ({{daily_returns}})
), adjusted AS (
    SELECT date, s.ticker,
           product(if(kind = 'split', amount, 1)) AS split_ratio,
           sum(if(kind = 'dividend', amount, 0)) AS dividend,
           (close::DOUBLE * split_ratio + dividend) / previous_close::DOUBLE AS growth,
           growth - 1 AS total_return
    FROM steps s
    LEFT JOIN notices n ON n.ticker = s.ticker AND ex_date > previous_date AND ex_date <= date
    GROUP BY date, s.ticker, close, previous_close
)
SELECT * EXCLUDE (growth),
       100 * product(coalesce(growth, 1)) OVER (PARTITION BY ticker ORDER BY date) AS index_level
FROM adjusted
