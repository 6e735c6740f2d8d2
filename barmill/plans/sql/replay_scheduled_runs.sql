WITH {{run_statuses}}, raw AS (
    SELECT date, ticker, run_id AS raw_run_id, {{stored_prices}}
    FROM (SELECT run_id, date, ticker, close FROM feed) JOIN statuses USING (run_id)
    WHERE status IN ('loaded', 'mart_failed')
    QUALIFY run_id = max(run_id) OVER (PARTITION BY date, ticker)
), mart AS (
    SELECT date, ticker, run_id AS mart_run_id, {{stored_prices}}, {{stored_ratios}}
    FROM (SELECT * EXCLUDE (close) FROM metrics) JOIN statuses ON batch = run_id
    WHERE status = 'loaded'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY date, ticker)
)
SELECT * FROM raw LEFT JOIN mart USING (date, ticker)
