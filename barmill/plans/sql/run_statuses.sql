-- Fragment: named subqueries up to `statuses`, how far each run in the feed gets.
feed AS ({{clean_feed}}), gated AS (
    SELECT run_id, count(*) AS row_count, {{batch_verdict}} = 'passed' AS is_valid,
           bool_or({{bar_is_unstorable}}) AS is_unstorable
    FROM feed
    GROUP BY run_id
), closes AS (
    SELECT run_id AS batch, ticker, date, close
    FROM feed JOIN gated USING (run_id)
    WHERE is_valid AND NOT is_unstorable
), metrics AS ({{series_metrics}}), statuses AS (
    SELECT run_id, row_count,
           CASE WHEN NOT is_valid THEN 'rejected'
                WHEN is_unstorable THEN 'raw_failed'
                WHEN run_id IN (SELECT batch FROM metrics WHERE {{metric_is_unstorable}})
                THEN 'mart_failed'
                ELSE 'loaded' END AS status
    FROM gated
)
