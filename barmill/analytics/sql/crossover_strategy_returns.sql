WITH rules AS (
    SELECT *, unnest([7, 10, 20, 50]) AS fast, unnest([30, 50, 100, 200]) AS slow
    FROM ({{daily_returns}})
), signals AS (
    SELECT *, bar_no >= slow AND slow * sum(close) OVER (series ROWS fast - 1 PRECEDING)
                               > fast * sum(close) OVER (series ROWS slow - 1 PRECEDING) AS signal
    FROM rules
    WINDOW series AS (PARTITION BY ticker, fast ORDER BY date)
), positions AS (
    SELECT *, lag(signal, 1, false) OVER series AS held,
           lag(signal, 2, false) OVER series AS was_held
    FROM signals
    WINDOW series AS (PARTITION BY ticker, fast ORDER BY date)
)
SELECT ticker, fast, slow,
       product(if(held, close::DOUBLE / previous_close::DOUBLE, 1)) AS strategy_growth,
       arg_max(close, date)::DOUBLE / arg_min(close, date)::DOUBLE AS hold_growth,
       (count(*) FILTER (held))::INTEGER AS held_bars,
       (count(*) FILTER (held AND NOT was_held))::INTEGER AS entries
FROM positions
GROUP BY ticker, fast, slow
