WITH typed AS (
    SELECT run_id, coalesce(start_date <> '' AND end_date <> '', false) AS is_backfill,
           [if(day SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(day AS DATE), NULL)
            FOR day IN [ds, start_date, end_date]] AS days
    FROM run_requests
), windows AS (
    SELECT run_id, if(is_backfill, 'backfill', 'daily') AS mode,
           if(is_backfill, days[2], days[1] - 60) AS window_start,
           if(is_backfill, days[3], days[1] + 1) AS window_end
    FROM typed
)
SELECT *, if(window_start >= window_end, 0, window_end - window_start)::INTEGER AS window_days
FROM windows
