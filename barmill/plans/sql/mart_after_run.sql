-- Fragment: named subqueries up to `mart`, an empty mart after a run over `loaded`.
closes AS (
    SELECT 0 AS batch, ticker, date, close FROM loaded
), metrics AS ({{series_metrics}}), mart AS (
    SELECT date, ticker, {{stored_prices}}, {{stored_ratios}}
    FROM (SELECT * EXCLUDE (close) FROM metrics)
    WHERE (SELECT NOT bool_or({{metric_is_unstorable}}) FROM metrics)
)
