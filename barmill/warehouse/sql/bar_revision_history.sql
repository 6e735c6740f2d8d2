WITH starts AS (
    SELECT *, row_number() OVER arrivals AS delivery_no,
           count(*) OVER (PARTITION BY date, ticker) AS total
    FROM ({{sound_feed}})
    WINDOW arrivals AS (PARTITION BY date, ticker ORDER BY fetched_at, bar_id)
    QUALIFY close IS DISTINCT FROM lag(close) OVER arrivals
         OR volume IS DISTINCT FROM lag(volume) OVER arrivals
)
SELECT date, ticker, (row_number() OVER versions)::INTEGER AS version, close, volume,
       coalesce(lead(delivery_no) OVER versions, total + 1) - delivery_no AS deliveries,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY date, ticker ORDER BY delivery_no)
