WITH compared AS (
    SELECT *, close * count(*) OVER recent > sum(close) OVER recent AS is_above
    FROM ({{daily_returns}})
    WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
), days AS (
    SELECT coalesce(market, 'unknown') AS market, date,
           count(*) FILTER (close > previous_close) AS advancers,
           count(*) FILTER (close < previous_close) AS decliners,
           count(*) FILTER (close = previous_close) AS unchanged,
           count(*) FILTER (is_above) AS above_ma30
    FROM compared LEFT JOIN listings USING (ticker)
    WHERE bar_no > 1
    GROUP BY ALL
)
SELECT *, (sum(advancers - decliners) OVER (PARTITION BY market ORDER BY date))::BIGINT
              AS advance_line
FROM days
