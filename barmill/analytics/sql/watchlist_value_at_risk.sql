WITH holdings AS (
    SELECT DISTINCT run_id, unnest(tickers) AS ticker FROM run_requests
), days AS (
    SELECT run_id, date, count(*)::INTEGER AS members, avg(total_return) AS portfolio_return
    FROM holdings JOIN ({{total_return_index}}) USING (ticker)
    WHERE total_return IS NOT NULL
    GROUP BY run_id, date
), histories AS (
    SELECT *, if(count(*) OVER earlier = 100, list_sort(list(portfolio_return) OVER earlier)[:5], NULL)
                  AS worst
    FROM days
    WINDOW earlier AS (PARTITION BY run_id ORDER BY date ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (worst), -worst[5] AS value_at_risk, -list_avg(worst) AS expected_shortfall,
       worst[5] - portfolio_return > 1e-9 AS breach
FROM histories
