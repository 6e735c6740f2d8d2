WITH extracted AS ({{daily_batch}}), {{raw_after_run}}, {{mart_after_run}}
SELECT * FROM raw LEFT JOIN mart USING (date, ticker)
